"""Test each query on the stored sample tables and on empty tables."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import run_reference_sql, stored, words, write_corpus
from tritally.llm import queries

SCHEMAS = {
    "balanced_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "quality_verdicts": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "repeated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "training_shards": "slot:bigint,shard:int,sequence:bigint,n_tokens:int,doc_ids:array<bigint>",
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "packed_sequences": "doc_id:bigint,doc_tokens:bigint,copy:bigint,first_token:bigint,n_tokens:bigint,bin_id:bigint",
    "embedding_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "tokenizer_alignment": (
        "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,"
        "groups_sha256:string"
    ),
}


def join_labels(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"),
        on="doc_id",
        suffixes=("_found", ""),
    )


def test_empty_tables_return_no_rows_with_expected_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def check_query(name: str) -> None:
        result_df = getattr(queries, name)(spark, data_dir)
        assert (
            result_df.schema.simpleString().startswith(f"struct<{SCHEMAS[name]}")
            and collect_sorted_rows(result_df) == []
        ), name

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, SCHEMAS))


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_query_matches_reference_sql(spark, sample_data, name):
    assert collect_sorted_rows(
        getattr(queries, name)(spark, sample_data)
    ) == run_reference_sql(name, sample_data)


def test_shard_sizes_are_balanced_within_one_document(spark, sample_data):
    shards_table = queries.balanced_shards(spark, sample_data).toArrow()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in stored(sample_data, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(shards_table, "doc_id", "size", "text_crc32") == [
        (n, len(text) + 8, zlib.crc32(text)) for n, text in texts
    ]
    sizes = shards_table.to_pandas().groupby("shard")["size"]
    assert (
        list(sizes.groups) == list(range(24))
        and (sizes.sum() - sizes.sum().mean()).abs().max() < sizes.max().max()
    )


def test_quality_verdicts_agree_with_unseen_labels(spark, large_data):
    verdicts = join_labels(queries.quality_verdicts(spark, large_data), large_data)
    passing = verdicts[~verdicts.base_failed]
    assert not verdicts[verdicts.base_failed].kept.any()
    assert (
        passing[passing.quality == 1].kept.mean() > 0.99
        and passing[passing.quality == 0].kept.mean() < 0.05
    )


def test_toxicity_meets_precision_and_recall_on_held_out_labels(spark, large_data):
    scored = join_labels(queries.toxicity_scores(spark, large_data), large_data)
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all() and scored.score.between(
        0, 1
    ).all()
    held_out = scored[scored.held_out]
    assert (
        held_out[held_out.toxic == 1].predicted.mean() > 0.9
        and held_out[held_out.predicted == 1].toxic.mean() > 0.9
    )


def test_toxicity_meets_precision_and_recall_with_few_positive_labels(
    spark, sample_data
):
    held_out = join_labels(
        queries.toxicity_scores(spark, sample_data), sample_data
    ).query("held_out")
    assert (
        held_out[held_out.toxic == 1].predicted.mean() > 0.6
        and held_out[held_out.predicted == 1].toxic.mean() > 0.9
    )


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample_data):
    mix_table = queries.source_mix(spark, sample_data).toArrow()
    texts = stored(sample_data, "documents", "doc_id", "text")
    assert collect_sorted_rows(mix_table, "doc_id", "size") == [
        (doc_id, len(words(text))) for doc_id, text in texts
    ]
    sources = (
        mix_table.to_pandas()
        .groupby("source")
        .agg({"size": "sum", "target": "max", "taken": "sum"})
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        sources.target <= 2 * sources["size"]
    ).all()


def test_token_counts_match_shards_and_packed_sequences(spark, sample_data):
    counts = (
        queries.token_counts(spark, sample_data)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert (counts.over_limit == (counts.n_tokens > 1024)).all()
    assert (
        queries.training_shards(spark, sample_data).toPandas().n_tokens.sum()
        == (counts.n_tokens + 1).sum()
    )
    packed = queries.packed_sequences(spark, sample_data).toPandas()
    assert packed.groupby("doc_id").n_tokens.sum().equals(counts.n_tokens + 1)
    assert packed.n_tokens.sum() > 0.99 * packed.groupby("bin_id").bin_size.max().sum()


def test_embedding_neighbours_meet_target_recall(spark, large_data):
    ids, vectors = map(
        np.array, zip(*stored(large_data, "embeddings", "vec_id", "embedding"))
    )
    products = np.where(
        ids[ids % 20 == 0, None] == ids, -np.inf, vectors[ids % 20 == 0] @ vectors.T
    )
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids[ids % 20 == 0], products)
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, large_data), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)
