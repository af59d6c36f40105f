"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tritally.llm.periodicity import RunSettings, collapse_runs, find_maximal_runs
from tritally.llm.queries import describe_runs
from tritally.llm.suffixes import NO_SUCCESSOR, SuffixArray, WaveletTree


def reference_runs(
    items: Sequence, settings: RunSettings = RunSettings()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by comparing the sequence with itself at every shift."""
    symbols = pd.factorize(np.array(items, object))[0]
    periods = {}
    for period in range(1, len(symbols) // settings.least_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(
            settings.least_words, settings.least_repeats * period
        )
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_periodicity_summary(doc_id: int | None, text_words: list[str]) -> tuple:
    runs = reference_runs(text_words)
    dropped_positions = {
        idx
        for start, length, period in runs
        for idx in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for idx, word in enumerate(text_words) if idx not in dropped_positions
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)
    )
    return doc_id, len(runs), *top_run_stats, *digests, len(dropped_positions)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-symbol alphabet, truncated at random positions."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1)
    repeated = (pattern * 9)[
        : rng.randint(len(pattern), len(pattern) * rng.choice([2, 4, 9]))
    ]
    return (
        generate_nested_repeats(rng, 0) * rng.randint(0, 1)
        + repeated
        + generate_nested_repeats(rng, rng.randrange(depth))
    )


def test_suffix_order_and_successor_queries_match_brute_force():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 63, 64, 65, 300):
        symbols = rng.integers(2, size=size)
        order = SuffixArray(symbols).order
        assert order.tolist() == sorted(
            range(size), key=lambda start: symbols[start:].tolist()
        )
        (low, high), min_values = np.sort(
            rng.integers(size + 1, size=(2, 200)), axis=0
        ), rng.integers(size + 70, size=200)
        expected = [
            min((v for v in order[a:b] if v >= x), default=NO_SUCCESSOR)
            for a, b, x in zip(low, high, min_values)
        ]
        assert WaveletTree(order).successor(low, high, min_values).tolist() == expected


@pytest.mark.parametrize(
    "settings",
    [RunSettings(), RunSettings(1), RunSettings(7, 4), RunSettings(47)],
    ids=str,
)
def test_finds_every_run_with_its_smallest_period(settings):
    rng = random.Random(str(settings))
    fibonacci = ([0], [0, 1])
    for _ in range(13):
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for symbols in [
        [],
        [5],
        fibonacci[1],
        *(generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)),
    ]:
        starts, ends, periods = find_maximal_runs(np.array(symbols, np.int64), settings)
        assert list(zip(starts, ends - starts, periods)) == reference_runs(
            symbols, settings
        )


@pytest.mark.parametrize("period", [1, 7, 8, 9, 15, 16, 17, 64])
def test_finds_minimum_length_run_at_every_offset(period):
    length = max(24, 3 * period)
    for offset in range(2 * period + 8):
        symbols = np.concatenate([-1 - np.arange(offset), np.arange(length) % period])
        assert np.stack(find_maximal_runs(symbols)).T.tolist() == [
            [offset, offset + length, period]
        ]
        assert not len(find_maximal_runs(symbols[:-1]).starts)


def test_settings_reject_fewer_than_three_repeats():
    with pytest.raises(ValueError, match="three repeats"):
        RunSettings(least_repeats=2)


def test_collapse_runs_preserves_surrounding_text_and_other_columns(spark):
    periodic_texts = {
        1: " Start:\t" + "ha ho\n" * 20 + " end ",
        2: "again " * 500_000,
        3: f"{generate_text(3, 60_000)} " * 3,
    }
    # Documents 4 and 5 would form a run only if they were concatenated.
    rows = [
        *periodic_texts.items(),
        (4, "so " * 20),
        (5, "so " * 20),
        *make_edge_case_documents(),
    ]
    collapsed_df = collapse_runs(documents(spark, rows).coalesce(1))
    assert collapsed_df.select("row.*").columns[5:] == CLASHING_NAMES
    expected_texts = {
        1: " Start:\tha ho\n end ",
        2: "again ",
        3: f"{generate_text(3, 60_000)} ",
    }
    expected = [
        (doc_id, expected_texts.get(doc_id, text), len(words(text)))
        for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(
        collapsed_df.select("row.doc_id", "row.text", "n_words")
    ) == sort_rows(expected)


def test_describe_runs_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        " \n".join("éÉ😀"[symbol] for symbol in generate_nested_repeats(rng, 3))
        for _ in range(150)
    ]
    tied_runs_text = "a b " * 15 + "c d e " * 15
    rows = [
        *enumerate([tied_runs_text, *texts]),
        *make_edge_case_documents(long_words=3000),
    ]
    expected = [
        reference_periodicity_summary(doc_id, words(text)) for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(describe_runs(documents(spark, rows))) == sort_rows(
        expected
    )
    assert expected[0][1:6] == (2, 0, 30, 2, 15_000)
    assert collect_sorted_rows(describe_runs(documents(spark, []))) == []
