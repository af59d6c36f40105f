"""A common tokenizer interface that provides token ids for a batch of texts and the bytes of each token.

Both implementations encode text with one leading space. Neither adds special tokens, and special token strings in the
input are treated as ordinary text.
"""

from __future__ import annotations

import os
import re
from dataclasses import replace
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tritally.llm.arrays import from_list_array, to_binary_array
from tritally.llm.text import Spans, Texts
from tritally.llm.tokens import TOKENIZER_DIR_ENV_VAR, ByteBpe

# The character that represents a space in a SentencePiece vocabulary.
_SPACE_MARKER = "▁"


class Encoder(Protocol):
    """A tokenizer whose token `i` decodes to the bytes `spellings[i]`."""

    spellings: pa.Array

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `add_leading_space(texts)` as a ragged array."""


def add_leading_space(texts: Texts) -> Texts:
    """Prepend a space to each non-empty text."""
    is_non_empty = np.diff(texts.offsets) > 0
    offset_shifts = np.concatenate([[0], np.cumsum(is_non_empty)])
    return Texts(
        np.insert(texts.data, texts.offsets[:-1][is_non_empty], ord(" ")),
        texts.offsets + offset_shifts,
    )


class ByteLevelEncoder:
    """An encoder backed by a byte-level BPE vocabulary."""

    def __init__(self, tokenizer: ByteBpe):
        self._tokenizer = replace(tokenizer, special_ids={})
        token_bytes = [b""] * tokenizer.size
        for byte, token_id in enumerate(tokenizer.byte_ids.tolist()):
            token_bytes[token_id] = bytes([byte])
        for pair, token_id in zip(tokenizer.pairs.tolist(), tokenizer.merged.tolist()):
            left, right = divmod(pair, 1 << 32)
            token_bytes[token_id] = token_bytes[left] + token_bytes[right]
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return self._tokenizer.encode(add_leading_space(texts))


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece model, which adds the leading space itself.

    If the model preserves all spaces and no piece spans a word and the following space, words tokenize independently.
    Each distinct word in a batch is then encoded only once.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        pieces = model.id_to_piece(list(range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        preserves_spaces = (
            model.normalize(" a  b ").replace(_SPACE_MARKER, " ") == "  a  b "
        )
        self._by_word = preserves_spaces and not any(
            re.search(rb"[^ ] ", token) for token in token_bytes
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        in_segment = ~self._separators(texts)
        segments = Spans.where(in_segment, texts.offsets)
        byte_offsets = np.concatenate([[0], np.cumsum(segments.ends - segments.starts)])
        dictionary_array = to_binary_array(
            texts.data[in_segment], byte_offsets
        ).dictionary_encode()
        encoded = self._model.encode(
            dictionary_array.dictionary.to_pylist(), num_threads=1
        )
        ids, offsets = from_list_array(
            pa.array(encoded, pa.list_(pa.int32())).take(dictionary_array.indices)
        )
        return ids.to_numpy(), offsets[segments.offsets]

    def _separators(self, texts: Texts) -> np.ndarray:
        """Return a mask of the spaces that are safe to split on. The model restores each as the next segment's prefix."""
        is_space = texts.data == ord(" ")
        is_separator = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            is_separator[1:-1] = is_space[1:] & ~is_space[:-1]
            is_separator[texts.offsets] = is_separator[texts.offsets - 1] = False
        return is_separator[:-1]


def load_encoder(name: str, directory: str | None = None) -> Encoder:
    """Load a SentencePiece `.model` or byte-level BPE `.json` from `directory`, which defaults to `TOKENIZER_DIR`."""
    if not name.endswith(".model"):
        return ByteLevelEncoder(ByteBpe.load(name, directory))
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    return SentencePieceEncoder(SentencePieceProcessor(model_proto=path.read_bytes()))
