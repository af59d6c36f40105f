"""Global ordering and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName
from tritally.session import checkpoint

BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_position"


class NumberedRows(NamedTuple):
    """Rows numbered consecutively from `after + 1` to `last`."""

    rows: DataFrame
    after: int
    last: int


def range_partition_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort `df` by `order`, adding each row's partition id (`BLOCK_COLUMN`) and position.

    Range boundaries are sampled, so the result is checkpointed: recomputing it could pick different boundaries.
    """
    blocks = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        blocks.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> NumberedRows:
    """Prepend `output_col` with consecutive row numbers in the given order, starting at `after + 1`.

    Each partition is numbered independently; only one summary row per partition is collected. Sampling the range
    boundaries scans `df` an extra time, so checkpoint it first if it is expensive to compute.
    """
    blocks = range_partition_rows(df, order)
    block_stats = sorted(
        blocks.groupBy(BLOCK_COLUMN)
        .agg(F.min(_POSITION_COLUMN), F.count("*"))
        .collect()
    )
    start_numbers = list(
        accumulate((size for _, _, size in block_stats), initial=after + 1)
    )
    offsets = {
        block: number - position
        for (block, position, _), number in zip(block_stats, start_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    numbered = blocks.selectExpr(
        f"{_POSITION_COLUMN} + array({offsets_sql})[{BLOCK_COLUMN}] AS {output_col}",
        "*",
    )
    return NumberedRows(
        numbered.drop(BLOCK_COLUMN, _POSITION_COLUMN), after, start_numbers[-1] - 1
    )


def with_offsets(
    df: DataFrame,
    group_col: str,
    block: Column,
    order: Sequence[str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight_col` per `group_col`, ordered by `block` then `order`.

    Each window partition holds one block's rows or one total per block of a group, rather than the whole group.
    Neither the group nor the block may be null. Scans `df` twice.
    """
    df = df.withColumn("_block", block)

    def prefix_sum(window: WindowSpec) -> Column:
        return F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(weight_col)

    totals = df.groupBy(group_col, "_block").agg(F.sum(weight_col).alias(weight_col))
    offsets = totals.select(
        group_col,
        "_block",
        prefix_sum(Window.partitionBy(group_col).orderBy("_block")).alias("_base"),
    )
    local_sum = prefix_sum(Window.partitionBy(group_col, "_block").orderBy(*order))
    return (
        df.join(offsets, [group_col, "_block"])
        .withColumn(output_col, F.col("_base") + local_sum)
        .drop("_block", "_base")
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest id in use, or 0 if there is no positive id. New ids can start after it."""
    return df.selectExpr(f"greatest(max({id_col}), 0)").first()[0]
