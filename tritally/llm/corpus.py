"""Key documents by text digest, so exact duplicates are processed once and ids need not be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.frames import row_as_struct
from tritally.llm.text import text_digest
from tritally.operators.relations import join_skewed_groups, split_by_keys


def select_with_digest(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest` and `text` for every row."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_digest("text").alias("digest"),
        F.col("text").cast("string"),
    )


def with_texts(
    wanted: DataFrame, docs: DataFrame, digests: DataFrame | None = None
) -> DataFrame:
    """Replace `digest` in `wanted` with the matching `text`, prefiltering `docs` so few other texts are shuffled.

    `wanted` is read twice unless `digests`, a cheaper table containing all of its digests, is provided.
    """
    _, candidates_df = split_by_keys(
        select_with_digest(docs).drop("doc_id"),
        wanted if digests is None else digests,
        ["digest"],
    )
    return wanted.join(candidates_df.dropDuplicates(["digest"]), "digest").drop(
        "digest"
    )


def split_by_verdicts(
    docs: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents, as `row` structs, into candidate matches left-joined to `verdicts` and the unshuffled rest.

    `verdicts` is a materialized table with one row per `digest` for a subset of digests, with the copy count in
    `members`. Its columns are null for the few candidates that are false positives.
    """
    keyed_df = docs.select(text_digest("text").alias("digest"), row_as_struct(docs))
    unmatched_df, candidates_df = split_by_keys(keyed_df, verdicts, ["digest"])
    return join_skewed_groups(
        candidates_df, verdicts, "digest", F.col("row.doc_id"), "left"
    ), unmatched_df.select("row")
