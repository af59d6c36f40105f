"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory. All but the last return only the `documents`
columns, dropping any extra input columns. See each operator's docstring for how it handles nulls, empty texts,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.llm.mixing import round_robin_weights, mix_sources
from tritally.llm.near_duplicates import drop_near_duplicates
from tritally.llm.queries import (
    REPEAT_WINDOW_WORDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    pack_for_training,
    read_table,
    toxicity_model,
)
from tritally.llm.repeats import remove_repeats
from tritally.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score at or above the toxicity threshold. Null and empty texts are kept."""
    return docs.select(DOCUMENT_COLUMNS).where(
        toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, using 5-word shingles and a similarity of 0.8 or more.

    Keeps the lowest ID in each cluster and one copy of any duplicate rows. Null and blank texts are all kept, and
    long texts are compared without truncation.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, recompute `n_chars` and drop documents whose words were all removed.

    Every occurrence is removed, so all copies of a duplicate row would be dropped. Null, empty and short texts pass
    through unchanged.
    """
    cleaned_df = remove_repeats(
        docs.select(DOCUMENT_COLUMNS), REPEAT_WINDOW_WORDS
    ).select("row.*", "n_removed")
    filtered_df = cleaned_df.where(r"n_removed = 0 OR text RLIKE '\\S'")
    return filtered_df.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning one row per document and epoch with its original ID and only the sampled words.

    Null and blank texts have no words to sample and are dropped. Duplicate rows count separately, and a null source is
    treated as a source of its own.
    """
    mixed_df = mix_sources(
        docs.select(DOCUMENT_COLUMNS), round_robin_weights(*SOURCE_WEIGHTS)
    ).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences, returning one row per document chunk with its `tokens`.

    A null or empty text becomes a single end-of-text token, and a long text is split into several chunks. Different
    epochs of the same document never share a sequence.
    """
    return pack_for_training(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
