"""Test that word splitting and hashing are consistent across Spark, NumPy and plain Python."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import evaluate_expression, create_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, words
from tritally.llm.frames import explode_range
from tritally.llm.text import (
    Texts,
    hash_terms,
    chunk_batches,
    normalise_whitespace,
    split_words,
)


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab\x00é😀 \t\n\x0b\x1c ", max_size=50)))
def test_word_hash_is_independent_of_position(texts):
    batch = Texts.of(pa.array([" skipped", *texts], pa.string())[1:])
    word_spans = batch.words()
    hashes = batch.hashes(word_spans.starts, word_spans.ends).tolist()
    assert [hashes[start:end] for start, end in pairwise(word_spans.offsets)] == [
        hash_terms(words(text)).tolist() for text in texts
    ]
    assert len(set(hashes)) == len({word for text in texts for word in words(text)})


def test_words_differing_in_one_byte_or_length_have_distinct_hashes():
    terms = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for char in "ab\x00"
        for suffix_len in (0, 9)
    }
    assert len(set(hash_terms(terms))) == len(terms)


def test_spark_word_splitting_matches_python(spark):
    texts = [text for _, text, *_ in make_edge_case_documents(100)]
    assert evaluate_expression(spark, split_words("text"), texts) == list(
        map(words, texts)
    )
    assert evaluate_expression(spark, normalise_whitespace("text"), texts) == [
        " ".join(words(text)) for text in texts
    ]


def test_chunk_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["x" * 300, None, "y" * 5000, "", "z" * 900]})
    chunks = list(chunk_batches([batch, batch.slice(0, 0)], chunk_bytes=1000))
    assert len(chunks) == 3 and pa.concat_batches(chunks) == batch


def test_explode_range_spreads_large_range_across_partitions(spark):
    exploded_df = explode_range(
        create_dataframe(spark, "n int", [(None,), (0,), (2,), (20_000,)]),
        F.col("n"),
        "number",
    )
    assert collect_sorted_rows(exploded_df) == [
        (n, number) for n in (2, 20_000) for number in range(n)
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    exploded_df.where("n > 2").select(F.spark_partition_id())
                )
            )
        )
        > 1
    )
