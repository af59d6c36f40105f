"""Test cross-tokenizer alignment against both tokenizer libraries and a naive reference implementation."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, stored, write_corpus
from tritally.llm.alignment import align_tokens, compute_token_overlaps
from tritally.llm.encoders import load_encoder
from tritally.llm.merge_path import find_diagonal_splits, compute_overlaps
from tritally.llm.queries import (
    SECOND_TOKENIZER_FILE,
    TOKENIZER_FILE,
    tokenizer_alignment,
)
from tritally.llm.text import Texts

# Synthetic texts with irregular whitespace, special tokens, and U+2581, which SentencePiece treats as a space.
EDGE_CASE_TEXTS = [
    " ",
    "a ",
    "a  ",
    "  a   b \n c",
    "<s>x</s><unk><0x41>",
    "ﬁ①�",
    "a▁b",
    " " * 70 + "x" * 300,
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, SECOND_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoders():
    return load_encoder(TOKENIZER_FILE), load_encoder(SECOND_TOKENIZER_FILE)


def tokens_by_end_offset(text: str | None) -> tuple[dict[int, int], dict[int, int]]:
    """Map end byte offsets to token IDs for each tokenizer. Both maps are empty if the text does not round-trip."""
    byte_tokenizer, sp_tokenizer = libraries()
    a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, sp_tokenizer.id_to_piece(b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return {}, {}
    return dict(zip(accumulate(map(len, a.tokens)), a.ids)), dict(
        zip(accumulate(map(len, piece_bytes)), b)
    )


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    (a, b), groups, group = tokens_by_end_offset(text), [], ([], [])
    for end in sorted(a.keys() | b.keys()):
        for ids, side in zip(group, (a, b)):
            ids += [side[end]] if end in side else []
        if end in a and end in b:
            groups.append(group)
            group = ([], [])
    return groups


def reference_report(docs: list[tuple]) -> list[tuple]:
    doc_groups = [(doc_id, reference_groups(text)) for doc_id, text, *_ in docs]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = []
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        rows.append((doc_id, *token_counts, len(groups), len(links), *scores, digest))
    return sort_rows(rows)


@pytest.mark.parametrize("piece_steps", [1, 2, 7, 1000])
def test_overlaps_are_independent_of_merge_partition_size(piece_steps):
    rng = random.Random(piece_steps)
    for size in [0, 1, *rng.choices(range(2, 90), k=150)]:
        a, b = (
            sorted({size, *rng.choices(range(size + 1), k=rng.randint(0, size))} - {0})
            for _ in "ab"
        )
        common_ends = sorted(set(a) & set(b))
        expected = Counter(
            tuple(sum(end <= byte for end in ends) for ends in (a, b, common_ends))
            for byte in range(size)
        )
        overlaps = compute_overlaps(
            np.array(a, np.int64), np.array(b, np.int64), piece_steps
        )
        assert list(
            zip(zip(overlaps.a, overlaps.b, overlaps.group), overlaps.n_bytes)
        ) == sorted(expected.items())


def test_diagonal_splits_lie_on_merge_path():
    a = np.array([1, 2, 3, 9, 12])
    b = np.array([3, 4, 5, 12])
    assert find_diagonal_splits(a, b, np.arange(10)).tolist() == [
        0,
        1,
        2,
        3,
        3,
        3,
        3,
        4,
        5,
        5,
    ]


def test_per_word_encoding_matches_reference_tokenizers(encoders):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "'s",
        "7",
        "<|endoftext|>",
        ".",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    byte_tokenizer, sp_tokenizer = libraries()
    byte_level_ids = [
        byte_tokenizer.encode(text and f" {text}", add_special_tokens=False).ids
        for text in texts
    ]
    for encoder, expected in zip(
        encoders, (byte_level_ids, sp_tokenizer.encode(texts))
    ):
        ids, offsets = encoder.encode(Texts.of(texts))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_alignment_groups_match_reference_for_edge_cases(spark, encoders):
    rows = [*make_edge_case_documents(long_words=400_000), *enumerate(EDGE_CASE_TEXTS)]
    expected = []
    for doc_id, text, *_ in rows:
        sides = list(zip(*reference_groups(text))) or [(), ()]
        ids = ([token for group in side for token in group] for side in sides)
        expected.append((doc_id, *ids, *(list(map(len, side)) for side in sides)))
    assert collect_sorted_rows(
        align_tokens(documents(spark, rows), *encoders).groups()
    ) == sort_rows(expected)
    assert (EDGE_CASE_TEXTS.index("a▁b"), [], [], [], []) in expected


def test_overlap_matrix_accounts_for_every_byte(spark, encoders):
    texts = [None, "Überraschungsmoment 😀 in 2024", *EDGE_CASE_TEXTS]
    overlaps_df = compute_token_overlaps(
        documents(spark, enumerate(texts)).coalesce(1), *encoders
    )
    for doc_id, a_positions, b_positions, overlap_bytes in collect_sorted_rows(
        overlaps_df.drop("a_ids", "b_ids")
    ):
        sides = tokens_by_end_offset(texts[doc_id])
        token_pairs = (
            tuple(sum(end <= byte for end in side) for side in sides)
            for byte in range(max(sides[0], default=0))
        )
        assert dict(zip(zip(a_positions, b_positions), overlap_bytes)) == Counter(
            token_pairs
        )


def test_link_counts_are_aggregated_across_corpus(spark, small_data, tmp_path):
    rows = [
        *stored(small_data, "documents"),
        *make_edge_case_documents(long_words=500),
        *enumerate(EDGE_CASE_TEXTS, start=10_000),
    ]
    assert collect_sorted_rows(
        tokenizer_alignment(spark, write_corpus(tmp_path, documents=rows))
    ) == reference_report(rows)
    blank_dir = write_corpus(tmp_path / "blank", documents=[(1, None), (2, "")])
    assert collect_sorted_rows(tokenizer_alignment(spark, blank_dir)) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]
