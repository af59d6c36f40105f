"""Test the Chosen Path similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, words
from tritally.llm import chosen_path, near_duplicates
from tritally.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from tritally.llm.text import Texts

SETTINGS = SimilarityJoinSettings(shingle_words=3, similarity=0.85)


def brute_force_clusters(
    rows: list[tuple], settings: SimilarityJoinSettings
) -> list[tuple]:
    shingle_sets, width = [], settings.shingle_words
    for _, text, *_ in rows:
        tokens = [word.encode().lower() for word in words(text)]
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    clusters = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(str(settings.similarity)) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if idx in merged else cluster
                for idx, cluster in enumerate(clusters)
            ]
    component_ids = [
        min({rows[idx][0] for idx in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        (row[0], len(shingles), component)
        for row, shingles, component in zip(rows, shingle_sets, component_ids)
    )


def numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = words(text)
    for idx in rng.sample(range(len(tokens)), num_edits):
        tokens[idx] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_components_match_brute_force_at_threshold_and_on_edge_cases(spark):
    chain = [numbered_words(start, start + 100, "c") for start in range(0, 60, 6)]
    at_threshold = [numbered_words(0, 22), numbered_words(0, 19)]
    below_threshold = [numbered_words(0, 102, "b"), numbered_words(0, 86, "b")]
    short_texts = ["Two words", "two\nWORDS", "two words more", "É", "é", "ONE"]
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [
                *chain[::-1],
                *at_threshold,
                *below_threshold,
                *short_texts,
                generate_text("no id", 60),
            ]
        ),
    ]
    actual = collect_sorted_rows(
        near_duplicate_components(documents(spark, rows), SETTINGS)
    )
    assert actual == brute_force_clusters(rows, SETTINGS)
    assert [row[2] for row in actual if row[0] in range(14)] == [0] * 10 + [
        10,
        10,
        12,
        13,
    ]


def test_branching_and_blocking_large_group_preserves_components(spark):
    rng = random.Random(1)
    original = generate_text("hot", 100)
    template = generate_text("template", 100)
    texts = [
        apply_random_edits(original, rng.choice([0, 1, 1, 2, 3, 4]), rng)
        for _ in range(150)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]] + [
        f"{template} {generate_text(n, 30)}" for n in range(40)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    small_block_settings = replace(
        SETTINGS, leaf_size=8, most_levels=12, block_shingles=1500
    )
    actual = collect_sorted_rows(
        near_duplicate_components(documents(spark, rows), small_block_settings)
    )
    assert (
        actual == brute_force_clusters(rows, small_block_settings)
        and 60 < len({row[2] for row in actual}) < 120
    )


def test_shuffle_volume_is_bounded_for_texts_sharing_a_template(spark, monkeypatch):
    template = numbered_words(0, 100)
    original_with_texts = near_duplicates.with_texts
    row_counts = []
    texts = [
        f"{template} {numbered_words(0, 25, f'own{number}-')}" for number in range(8000)
    ]
    rows = list(enumerate([*texts, f"{texts[5]} more", f"{texts[5]} more and more"]))

    def with_texts_spy(*args):
        row_counts.append(original_with_texts(*args).count())
        return original_with_texts(*args)

    monkeypatch.setattr(near_duplicates, "with_texts", with_texts_spy)
    duplicates_df = near_duplicate_components(documents(spark, rows), SETTINGS).where(
        "doc_id != component_id"
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "component_id") == [
        (8000, 5),
        (8001, 5),
    ]
    assert sum(row_counts) < 2 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    duplicates = [
        (7, generate_text("long", 300).upper()),
        (8, generate_text("long", 300).upper()),
        (9, generate_text("no id", 60) + " more"),
    ]
    docs = documents(spark, [*make_edge_case_documents(100), *duplicates])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) < set(collect_sorted_rows(docs))
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -8,
        -7,
        -6,
        -6,
        -5,
        -4,
        -3,
        -2,
        -1,
        7,
        9,
    ]


@pytest.mark.parametrize("depth", [4, 12])
def test_min_trees_reach_target_recall_at_threshold(depth):
    num_pairs, target_recall = 2000, 0.9
    texts = [
        numbered_words(0, end, f"p{pair}-")
        for pair in range(num_pairs)
        for end in (40, 32)
    ]
    tokens = chosen_path.compute_minhash_tokens(
        *chosen_path.build_shingle_sets(Texts.of(texts), 1), seed=0
    )
    assert np.mean(tokens[::2] == tokens[1::2]) == pytest.approx(0.8, abs=0.01)

    num_trees = chosen_path.min_trees_for_recall(0.8, depth, target_recall)
    num_colliding_pairs = 0
    for pair in range(num_pairs):
        roots = chosen_path.root_nodes(range(num_trees), seed=pair)
        left, right = (
            chosen_path.descend(
                roots, np.full(num_trees, 2 * pair + n), tokens, depth, 0.8
            )
            for n in (0, 1)
        )
        num_colliding_pairs += bool(set(left[0]) & set(right[0]))
    assert target_recall - 0.02 < num_colliding_pairs / num_pairs < 0.98
