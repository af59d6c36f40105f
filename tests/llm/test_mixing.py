"""Test that source mixing meets its targets and that its block, document and usage outputs are consistent."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import session_settings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, words
from tritally.llm.mixing import (
    MixPlan,
    MixSettings,
    round_robin_weights,
    mix_sources,
    weights_by_name,
    permute_index,
)

SETTINGS = MixSettings(block_words=7, blocks_per_shard=20)
# Sources are listed in code point order, so their round-robin weights are 5, 2, 1 and 5.
SOURCE_SIZES = {"Z": 300, "a": 3000, "é": 2000, None: 1000}
ROWS = [
    (
        1000 * source_idx + doc_idx,
        " ".join(f"{source}-{doc_idx}-{word_idx}" for word_idx in range(50)),
        None,
        source,
    )
    for source_idx, (source, size) in enumerate(SOURCE_SIZES.items())
    for doc_idx in range(size // 50)
]


@pytest.fixture(scope="module")
def mix(spark) -> MixPlan:
    return mix_sources(documents(spark, ROWS), round_robin_weights(5, 2, 1), SETTINGS)


def test_permute_index_is_bijective_and_depends_on_key(spark):
    df = spark.sql(
        "SELECT size, explode(sequence(0L, size - 1)) AS at FROM VALUES 1L, 2L, 7L, 1000L AS sizes(size)"
    )
    permuted_a, permuted_b = (
        permute_index(df.at, df["size"], F.lit(key)).alias(key)
        for key in ("one", "other")
    )
    result = df.select("*", permuted_a, permuted_b).toPandas()
    assert all(
        sorted(group.one) == sorted(group.other) == list(range(size))
        for size, group in result.groupby("size")
    )
    assert (
        np.abs(
            result[result["size"] == 1000][["at", "one", "other"]].corr() - np.eye(3)
        ).max(axis=None)
        < 0.1
    )


def test_redistributes_excess_from_capped_sources_and_meets_targets(mix):
    usage = mix.usage().toPandas()
    by_source = (
        usage.fillna("null")
        .groupby("source")
        .agg(target=("target", "first"), taken=("taken", "sum"))
    )
    # Of the 9,450-word budget, Z and null are capped at 600 and 2,000; the other two split the remainder 2:1.
    targets = {"Z": 600, "a": 6850 * 2 / 3, "é": 6850 / 3, "null": 2000}
    assert by_source.target.to_dict() == pytest.approx(targets)
    assert by_source.taken.to_dict() == {
        source: round(target) for source, target in targets.items()
    }
    assert len(usage) == len(ROWS) and (usage.taken <= 2 * usage["size"]).all()


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = collect_sorted_rows(mix.blocks(), "slot", "shard", "source", "text")
    assert [block[:2] for block in blocks] == [
        (slot, slot // 20) for slot in range(len(blocks))
    ]
    assert all(
        word.startswith(f"{source}-")
        for *_, source, text in blocks
        for word in words(text)
    )
    assert sum(len(words(text)) != 7 for *_, text in blocks) <= 2 * len(SOURCE_SIZES)

    word_counts = Counter(word for *_, text in blocks for word in words(text))
    words_per_doc = Counter()
    mixed_docs = collect_sorted_rows(mix.documents(), "doc_id", "text")
    for doc_id, text in mixed_docs:
        words_per_doc[doc_id] += len(words(text))
    assert word_counts == Counter(
        word for _, text in mixed_docs for word in words(text)
    )
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mix.usage(), "doc_id", "taken"))
    )
    # Each source completes a full epoch before any of its words is sampled again.
    assert Counter(word_counts.values()) == {1: 3150, 2: 3150}


def test_blocks_match_naive_chunking_of_each_source(mix):
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    streams = {source: [] for source in SOURCE_SIZES}
    for source, _, doc_id in collect_sorted_rows(
        mix.rows, "source", "first_word", "doc_id"
    ):
        streams[source] += words(texts[doc_id])
    slots = collect_sorted_rows(mix.slots, "slot", "source", "block", "block_words")
    expected = [
        (slot, streams[source][7 * block :][:size])
        for slot, source, block, size in slots
    ]
    assert [
        (slot, words(text))
        for slot, text in collect_sorted_rows(mix.blocks(), "slot", "text")
    ] == expected


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.slots.toPandas().sort_values("slot")
    is_source_a = (slots.source == "a").to_numpy()
    counts = is_source_a[: len(slots) // 20 * 20].reshape(-1, 20).sum(axis=1)
    share = is_source_a.mean()
    assert counts.var() == pytest.approx(20 * share * (1 - share), rel=0.5)
    assert (
        abs(
            slots[is_source_a & (slots.epoch == 0)][["slot", "block"]].corr().iloc[0, 1]
        )
        < 0.2
    )


def test_mix_is_deterministic_and_avoids_python_udfs_and_cross_joins(spark, mix):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reordered_mix = mix_sources(
            documents(spark, ROWS[::-1]).repartition(5),
            round_robin_weights(5, 2, 1),
            SETTINGS,
        )
        assert collect_sorted_rows(reordered_mix.spans()) == collect_sorted_rows(
            mix.spans()
        )
    physical_plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in physical_plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_keeps_edge_case_rows_intact_and_excludes_unweighted_sources(spark):
    rows = make_edge_case_documents(20_000)
    docs = documents(spark, [*rows, (1, "never taken", None, "unlisted")])
    mix_plan = mix_sources(
        docs,
        weights_by_name({"odd": 1, None: 3}),
        replace(SETTINGS, share=9, block_words=500),
    )
    expected = [
        (doc_id, len(words(text)), 2 * len(words(text))) for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(
        mix_plan.usage(), "doc_id", "size", "taken"
    ) == sort_rows([*expected, (1, 2, 0)])
    assert collect_sorted_rows(mix_plan.documents()) == sort_rows(
        [row for row in collect_sorted_rows(docs) if words(row[1]) and row[0] != 1] * 2
    )
