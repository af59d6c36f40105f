"""Test repeated passage removal against a brute-force count of every sliding window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, words
from tritally.llm import repeats
from tritally.llm.arrays import run_starts
from tritally.llm.recompression import parse, spellings, window_anchors
from tritally.llm.repeats import remove_repeats
from tritally.llm.text import hash_terms


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    def hash_windows(tokens: list[str]) -> list[int]:
        return [
            hash(tuple(tokens[start : start + window]))
            for start in range(len(tokens) - window + 1)
        ]

    window_counts = Counter(
        window_hash for _, text, *_ in rows for window_hash in hash_windows(words(text))
    )
    results = []
    for doc_id, text, *_ in rows:
        starts = [
            start
            for start, window_hash in enumerate(hash_windows(words(text)))
            if window_counts[window_hash] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                [word for idx, word in enumerate(words(text)) if idx not in removed],
                len(removed),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("window", [1, 5, 12, 35, 50])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_equal_windows_have_equal_anchors_regardless_of_context(window, alphabet):
    rng = random.Random(window * alphabet)
    fragments = [
        [str(rng.randrange(alphabet)) for _ in range(rng.randint(1, 3 * window))]
        for _ in range(15)
    ]
    fragments += [["0"] * (window // 2 + 1), ["0", "1"] * window]
    sequence = [word for fragment in rng.choices(fragments, k=200) for word in fragment]
    anchors, fingerprints = window_anchors(hash_terms(sequence), window)

    fingerprint_by_window = {}
    for start in range(len(sequence) - window + 1):
        fingerprint = None if anchors[start] < 0 else fingerprints[anchors[start]]
        assert (
            fingerprint_by_window.setdefault(
                tuple(sequence[start : start + window]), fingerprint
            )
            == fingerprint
        )


@pytest.mark.parametrize("window", [1, 12, 35])
@pytest.mark.parametrize("alphabet", [2, 1000])
def test_range_encodings_match_iff_words_match(window, alphabet):
    rng = random.Random(window * alphabet)
    fragments = [
        [str(rng.randrange(alphabet)) for _ in range(rng.randint(1, 90))]
        for _ in range(12)
    ] + [["0"] * 60]
    sequence = [word for fragment in rng.choices(fragments, k=100) for word in fragment]
    hashes = hash_terms(sequence)
    ranges = [
        (start, start + size)
        for size in (window, window + 1, 60)
        for start in range(len(sequence) - size + 1)
    ]
    encodings = list(
        zip(*spellings(hashes, parse(hashes, window)[0], *np.array(ranges).T))
    )
    passages = [tuple(sequence[start:end]) for start, end in ranges]
    assert (
        len(set(encodings)) == len(set(passages)) == len(set(zip(encodings, passages)))
    )


def test_long_repeat_is_verified_by_symbols_with_windows_only_at_boundaries(
    spark, monkeypatch
):
    original_windows = repeats._windows
    row_counts = []

    def windows_spy(*args):
        row_counts.append(original_windows(*args).count())
        return original_windows(*args)

    monkeypatch.setattr(repeats, "_windows", windows_spy)
    rows = [
        (
            n,
            f"{generate_text(n, 100)} edge{n} {generate_text('shared', 10_000)} end{n} {generate_text(-n, 100)}",
        )
        for n in (1, 2, 3)
    ]
    assert (
        collect_sorted_rows(remove_repeats(documents(spark, rows), 35), "n_removed")
        == [(10_000,)] * 3
    )
    assert row_counts[0] < 300


def test_non_repeating_text_has_sparse_unique_anchors():
    anchors, fingerprints = window_anchors(
        hash_terms(words(generate_text("fresh", 20_000))), 35
    )
    selected = anchors[run_starts(anchors)]
    assert np.mean(anchors[:-34] < 0) < 0.001 and len(selected) < 20_000 / 7
    assert len(set(fingerprints[selected[selected >= 0]])) == len(
        set(selected[selected >= 0])
    )


@pytest.mark.parametrize(("window", "long_words"), [(35, 200_000), (3, 2000)])
def test_remove_repeats_matches_brute_force(spark, window, long_words):
    shared = generate_text("shared", window)
    short = generate_text("short", window - 1)
    repeated = generate_text("twice", 2 * window)
    texts = [
        *(
            f"{generate_text(n, 40)} edge{n} {passage} end{n}"
            for n, passage in enumerate([shared, short, short])
        ),
        shared.replace(" ", "\t\n "),
        shared.upper(),
        f"{repeated} between {repeated}",
        *(f"x{length} " * length for length in (window, window + 1)),
        *(
            f"{generate_text(f'period {period}', period)} " * (2 + window // period)
            for period in (2, 7, 13)
        ),
        " ".join(words(generate_text("long", long_words))[-50:]),
    ]
    rows = [*make_edge_case_documents(long_words), *enumerate(texts)]
    docs = documents(spark, rows)
    cleaned_df = remove_repeats(docs, window)
    actual = collect_sorted_rows(
        cleaned_df.select("row.doc_id", "row.text", "n_removed")
    )
    assert sort_rows(
        (doc_id, words(text), num_removed) for doc_id, text, num_removed in actual
    ) == brute_force_remove_repeats(rows, window)
    assert set(
        collect_sorted_rows(cleaned_df.where("n_removed = 0").select("row.*"))
    ) < set(collect_sorted_rows(docs))


def test_removes_frequent_passage_and_preserves_surrounding_whitespace(spark):
    rows = [(n, "in\tone  two three\nout\n") for n in range(600)] + [
        (600, " Title\n\none two three End.\n")
    ]
    cleaned_df = remove_repeats(documents(spark, rows), 3).select(
        "row.text", "n_removed"
    )
    assert Counter(collect_sorted_rows(cleaned_df)) == {
        ("", 5): 600,
        (" Title\n\nEnd.\n", 3): 1,
    }
