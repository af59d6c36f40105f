"""Fact version history (SCD Type 2). A version is a run of consecutive deliveries with the same value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tritally.operators.numbering import BLOCK_COLUMN, range_partition_rows
from tritally.operators.relations import (
    broadcast_if_small,
    join_null_safe,
    find_duplicate_hashes,
    split_duplicate_candidates,
    union_all,
)
from tritally.operators.upsert import DELIVERY_ORDER
from tritally.schemas import FACT_KEY
from tritally.session import checkpoint, materialize

# A key with more deliveries than this is split across several partitions.
HOT_KEY_THRESHOLD = 100_000

VERSION_COLUMNS = (
    *FACT_KEY,
    "version_no",
    "value_text",
    "deliveries",
    "known_from",
    "known_until",
    "is_current",
)

# The hash comes first so that sorting by key rarely has to compare strings.
_HASHED_KEY = ("key_hash", *FACT_KEY)


def _build_singleton_versions(deliveries: DataFrame) -> DataFrame:
    """Build versions for keys that have a single row, without a shuffle."""
    return deliveries.selectExpr(
        *FACT_KEY,
        "1 AS version_no",
        "value_text",
        "bigint(copies) AS deliveries",
        "fetched_at AS known_from",
        "NULL AS known_until",
        "true AS is_current",
    )


def _build_versions_per_group(
    deliveries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build versions independently for each group. All three steps share one shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(*DELIVERY_ORDER)
    running_frame, full_frame = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    version_starts = deliveries.withColumns(
        {
            "place": F.sum("copies").over(running_frame) - F.col("copies"),
            "places": F.sum("copies").over(full_frame),
            "previous": F.lag("value_text").over(window),
        }
    ).where("place = 0 OR value_text IS DISTINCT FROM previous")
    return version_starts.withColumns(
        {
            "version_no": F.row_number().over(window),
            "next_place": F.lead("place").over(window),
            "known_until": F.lead("fetched_at").over(window),
        }
    ).selectExpr(
        *group_cols,
        "version_no",
        "value_text",
        "coalesce(next_place, places) - place AS deliveries",
        "fetched_at AS known_from",
        "known_until",
        "next_place IS NULL AS is_current",
    )


def _build_hot_key_versions(deliveries: DataFrame) -> DataFrame:
    """Build versions for keys with too many rows for one task.

    Deliveries are range-partitioned into blocks, and each block is versioned independently. Only the first and
    last version of a block can span a boundary, so only those are shuffled by key, merged and renumbered.
    Interior versions are numbered by offset from the first version in their block.
    """
    block_key = [*_HASHED_KEY, BLOCK_COLUMN]
    blocks = range_partition_rows(deliveries, [*_HASHED_KEY, *DELIVERY_ORDER])
    partitioned = blocks.repartitionById(blocks.rdd.getNumPartitions(), BLOCK_COLUMN)
    local_versions = checkpoint(
        _build_versions_per_group(partitioned, block_key)
    ).withColumnsRenamed({"version_no": "local_no", "is_current": "ends_block"})
    is_boundary = F.expr("local_no = 1 OR ends_block")

    window = Window.partitionBy(*_HASHED_KEY).orderBy(BLOCK_COLUMN, "local_no")
    is_unchanged = F.struct("value_text") == F.lag(F.struct("value_text")).over(window)
    version_increment = (
        F.when(F.col("local_no") > 1, F.col("local_no") - 1)
        .when(is_unchanged, 0)
        .otherwise(1)
    )
    next_block_start = F.lead("known_from").over(window)
    boundary_versions = (
        local_versions.where(is_boundary)
        .withColumns(
            {
                "advance": version_increment,
                "known_until": F.when(F.col("ends_block"), next_block_start).otherwise(
                    F.col("known_until")
                ),
                "is_current": F.lead(BLOCK_COLUMN).over(window).isNull(),
            }
        )
        .withColumn("version_no", F.sum("advance").over(window).cast("int"))
    )
    merged_versions = boundary_versions.groupBy(
        *_HASHED_KEY, "version_no", "value_text"
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min_by("known_from", BLOCK_COLUMN).alias("known_from"),
        F.max_by("known_until", BLOCK_COLUMN).alias("known_until"),
        F.bool_or("is_current").alias("is_current"),
    )
    offsets = boundary_versions.where("local_no = 1").selectExpr(
        *block_key, "version_no - 1 AS versions_before"
    )
    interior_versions = join_null_safe(
        local_versions.where(~is_boundary), broadcast_if_small(offsets), block_key
    ).selectExpr("*", "versions_before + local_no AS version_no", "false AS is_current")
    return union_all(
        df.select(*VERSION_COLUMNS) for df in (merged_versions, interior_versions)
    )


def build_version_history(
    deliveries: DataFrame,
    hot_key_deliveries: int = HOT_KEY_THRESHOLD,
    hashes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and version. Scans `deliveries` more than once.

    Each input row represents `copies` deliveries of its value. A version starts whenever the value changes, even
    if it reverts to an earlier one. `hot_key_deliveries` only controls which keys are split and does not affect
    the result. `hashes` is the materialized output of `find_duplicate_hashes`, if the caller already has it.
    """
    hashed = deliveries.select(
        F.xxhash64(*FACT_KEY).alias("key_hash"),
        *FACT_KEY,
        *DELIVERY_ORDER,
        "value_text",
        "fetched_at",
        "copies",
    )
    hash_counts = (
        materialize(find_duplicate_hashes(deliveries, FACT_KEY))
        if hashes is None
        else hashes
    )
    singletons, duplicate_candidates = split_duplicate_candidates(
        hashed, FACT_KEY, hash_counts
    )
    parts = [_build_singleton_versions(singletons)]
    hot_keys = hash_counts.where(F.col("count") > hot_key_deliveries).select("key_hash")
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        parts.append(
            _build_hot_key_versions(
                duplicate_candidates.join(hot_keys, "key_hash", "semi")
            )
        )
        duplicate_candidates = duplicate_candidates.join(hot_keys, "key_hash", "anti")
    return union_all(
        [
            *parts,
            _build_versions_per_group(duplicate_candidates, _HASHED_KEY).select(
                *VERSION_COLUMNS
            ),
        ]
    )
