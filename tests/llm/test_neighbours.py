"""Test collision-counting nearest neighbour search against exact inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import create_dataframe
from tests.compare import collect_sorted_rows
from tritally.llm.neighbours import (
    BandedIndex,
    SearchSettings,
    further_visits,
    nearest_neighbours,
)


def sample(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4000, 32))
    if kind == "clustered":
        vectors = 0.2 * vectors + rng.standard_normal((40, 32)).repeat(100, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * rng.lognormal(0, 0.5, (4000, 1))
        if kind == "unequal lengths"
        else vectors
    )


@pytest.mark.parametrize(
    ("kind", "most_verified"),
    [("uniform", 0.1), ("clustered", 0.04), ("unequal lengths", 0.35)],
)
def test_search_meets_target_recall_while_verifying_a_fraction_of_vectors(
    kind, most_verified
):
    vectors = sample(kind)
    index = BandedIndex(np.arange(len(vectors)), vectors, 20, SearchSettings())
    recalls = []
    verified_fractions = []
    for query_id in range(0, len(vectors), 40):
        products = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        ids, scores, num_verified = index.search(query_id, vectors[query_id])
        assert scores == pytest.approx(products[ids]) and len(ids) == 20
        recalls.append(len(set(ids) & set(np.argsort(-products)[:20])) / 20)
        verified_fractions.append(num_verified / len(vectors))
    assert np.mean(recalls) >= 0.95 and np.mean(verified_fractions) <= most_verified


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (5, [2, 1]),
        (4, [2, 1]),
        (4, [9, 9]),
        (6, [-1, 0]),
        (6, [-1, 0]),
        (7, [1, 0, 0]),
    ]
    invalid_rows = [
        (None, [3, 0]),
        *enumerate([None, [], [0, 0], [3, None], [3, math.nan], [-math.inf, 0]], 10),
    ]
    vectors_df = create_dataframe(
        spark,
        "vec_id long, embedding array<float>, score int, rank int",
        valid_rows + invalid_rows,
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id NOT BETWEEN 4 AND 6"),
        20,
        SearchSettings(seed=1),
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 4, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 6, -1.0),
    ]


def test_queries_prune_low_norm_blocks(spark, monkeypatch):
    vectors = sample("uniform")[:1000] * np.random.default_rng(1).lognormal(
        0, 1.5, (1000, 1)
    )
    visit_counts = []

    def further_visits_spy(*args):
        visit_counts.append(further_visits(*args).count())
        return further_visits(*args)

    monkeypatch.setattr("tritally.llm.neighbours.further_visits", further_visits_spy)
    vectors_df = create_dataframe(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        SearchSettings(vectors_per_block=50),
    )
    products = vectors @ vectors.T - np.diag(np.full(1000, np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1000, 20)
        for vec_id in np.argsort(-products[query_id])[:10]
    }
    assert len(
        expected.intersection(collect_sorted_rows(neighbours_df, "query_id", "vec_id"))
    ) >= 0.95 * len(expected)
    assert 0 < visit_counts[0] < 50 * 19 / 3


def test_every_query_block_searches_every_vector_block(spark):
    """One third of the vectors are identical."""
    rows = [
        (n, [3.0] * 32 if n % 3 == 0 else vector.tolist())
        for n, vector in enumerate(sample("uniform")[:300])
    ]
    vectors_df = create_dataframe(spark, "vec_id long, embedding array<double>", rows)
    settings = SearchSettings(vectors_per_block=70, queries_per_block=2)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 30 = 0"), 3, settings
    )
    assert collect_sorted_rows(neighbours_df) == [
        (query_id, rank, vec_id, 288.0)
        for query_id in range(0, 300, 30)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id][:3], 1
        )
    ]
