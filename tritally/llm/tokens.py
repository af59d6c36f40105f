"""Vectorised byte-level BPE encoding and token counting.

Each task splits a few megabytes of text into pre-tokens, deduplicates them, and stores them as a single ragged
array of symbols. In each round, every pre-token merges its own lowest-ranked pair in one vectorised step, so the
Python overhead scales with the number of rounds rather than the number of words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tritally.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    row_sums,
    run_starts,
    to_binary_array,
)
from tritally.llm.text import Texts, chunk_batches
from tritally.session import ship_library

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger chunks contain a higher share of duplicate pre-tokens, which are encoded only once.
TOKEN_CHUNK_BYTES = 4 << 20

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that the byte-level split pattern keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_RANK = np.iinfo(np.int32).max
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


@cache
def _classify_code_point(code_point: int) -> int:
    """Return a code point's character class. Probes `tokenizers`, since Unicode tables differ between versions."""
    if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF:
        return _OTHER
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _SPACE


def _classify_bytes(padded: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    ascii_classes = bytes(
        _classify_code_point(byte) if byte < 0x80 else _OTHER for byte in range(256)
    )
    classes = np.frombuffer(bytearray(padded).translate(ascii_classes), np.uint8)
    lead_positions = np.flatnonzero(padded >= 0xC0)
    widths = 2 + (padded[lead_positions] >= 0xE0) + (padded[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = padded[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | padded[starts + offset] & 0x3F
        indices, uniques = pd.factorize(code_points)
        multibyte_classes = np.array(
            [_classify_code_point(code_point) for code_point in uniques.tolist()],
            np.uint8,
        )[indices]
        for offset in range(width):
            classes[starts + offset] = multibyte_classes
    return classes


def _pre_token_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts under the byte-level split pattern. Pre-tokens never cross `boundaries`."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    classes = _classify_bytes(padded)
    is_boundary = np.zeros(len(padded), bool)
    is_boundary[boundaries] = True

    # A change of character class starts a pre-token, except that one leading space attaches to the text after it.
    class_changes = classes[1:] != classes[:-1]
    is_start = is_boundary.copy()
    is_start[1:] |= class_changes & (padded[:-1] != ord(" "))

    # Split off the last character of a whitespace run when more text follows.
    last_whitespace = np.flatnonzero(
        class_changes & (classes[:-1] == _SPACE) & ~is_boundary[1:] & ~is_start[:-1]
    )
    for _ in range(2):
        last_whitespace -= padded[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[: len(data)]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise an unused code point."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. The pair `pairs[r]` has rank `r` and merges into token `merged[r]`.

    `joins[x, y]` is true if any merged token contains byte `x` immediately followed by byte `y`.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joins: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> ByteBpe:
        """Load a `tokenizers` JSON file from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        joins = np.zeros((256, 256), bool)
        for left, right in merges:
            joins[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            byte_ids=np.array([vocab[char] for char in _bytes_to_unicode()], np.int32),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            joins=joins,
            special_ids={
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the maximum token id plus one."""
        return 1 + int(
            max(
                self.byte_ids.max(),
                self.merged.max(initial=0),
                *self.special_ids.values(),
            )
        )

    def id_type(self, end_token: int) -> str:
        """Return the smallest little-endian dtype (uint16 or uint32) that fits all token ids and `end_token`."""
        return "<u2" if max(self.size, end_token + 1) <= 1 << 16 else "<u4"

    def count(self, texts: Texts) -> np.ndarray:
        """Count the tokens in each text."""
        unique_pre_tokens, indices, offsets = self._pre_tokens(texts)
        _, token_offsets = self._encode_spellings(unique_pre_tokens)
        return row_sums(np.diff(token_offsets)[indices], offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of token ids."""
        unique_pre_tokens, indices, offsets = self._pre_tokens(texts)
        tokens, token_offsets = self._encode_spellings(unique_pre_tokens)
        lengths = np.diff(token_offsets)[indices]
        return (
            tokens[expand_ranges(token_offsets[indices], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split the texts into dictionary-encoded pre-tokens. Return the dictionary, indices and per-text offsets."""
        special_regex = b"|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        pattern = re.compile(special_regex or b"(?!)")
        view = memoryview(texts.data)
        bounds = texts.offsets.tolist()
        spans = [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(view, start, end)
        ]
        special_starts, special_ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_start = _pre_token_starts(
            texts.data, np.concatenate([texts.offsets, special_starts, special_ends])
        )
        is_start[
            expand_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        starts = np.flatnonzero(np.append(is_start, True))
        encoded = to_binary_array(texts.data, starts).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, texts.offsets),
        )

    def _encode_spellings(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pre-token as token ids. A special token maps to its single id.

        Merges never cross a byte pair absent from `joins`, so splitting there saves most rounds on very long words.
        """
        data, offsets = Texts.of(pre_tokens)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1], data[1:]]
        is_boundary[offsets] = True
        token_ids = self._merge(
            self.byte_ids[data], np.diff(np.flatnonzero(is_boundary))
        )
        for special_token, special_id in self.special_ids.items():
            if (row := pre_tokens.index(special_token).as_py()) >= 0:
                token_ids[offsets[row] : offsets[row + 1]] = -1
                token_ids[offsets[row]] = special_id
        positions = np.flatnonzero(token_ids >= 0)
        return token_ids[positions], np.searchsorted(positions, offsets)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges until none remain. Return each token id at its first byte's position, and -1 elsewhere."""
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.empty(len(symbols), np.int32)
        stale = positions
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            new_ranks = self.pairs.get_indexer(
                symbols[stale].astype(np.int64) << 32 | symbols[stale + 1]
            )
            ranks[stale] = np.where(new_ranks < 0, _NO_RANK, new_ranks)
            ranks[offsets[1:] - 1] = _NO_RANK

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            token_ids[positions[finished]] = symbols[finished]

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[to_merge], ranks[to_merge], is_active[to_merge + 1] = (
                self.merged[ranks[to_merge]],
                -1,
                False,
            )
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int64)[
                min_ranks != _NO_RANK
            ]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            newly_merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([newly_merged - 1, newly_merged])
        return token_ids


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaaa`), starting from the left."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) & 1 == 0
    ]


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, *passthrough_cols: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row of `docs`, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null and empty texts have
    zero tokens, and long texts are not truncated. Duplicate rows and null ids are kept. Other columns are dropped
    unless listed in `passthrough_cols`.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TOKEN_CHUNK_BYTES):
            texts = Texts.of(chunk["text"])
            counts = {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "n_tokens": tokenizer.count(texts),
            }
            yield pa.record_batch(
                counts | {name: chunk[name] for name in passthrough_cols}
            )

    ship_library(docs.sparkSession)
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *passthrough_cols
    )
    passthrough_schema = "".join(
        f", {name} {dtype}" for name, dtype in input_df.dtypes[2:]
    )
    return input_df.mapInArrow(
        count_partition, f"doc_id long, n_bytes long, n_tokens long{passthrough_schema}"
    )
