"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.session import get_shuffle_partitions

_RANGE_CHUNK_SIZE = 4096


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def explode_range(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Replicate each row `count` times, with a zero-based index in column `name`.

    Long ranges are split into chunks and repartitioned first, so no single task explodes too many rows.
    """
    chunks_df = df.where(count > 0).withColumn("_count", count.cast("long"))
    chunks_df = chunks_df.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _count - 1, {_RANGE_CHUNK_SIZE}))")
    )
    indices = F.expr(
        f"explode(sequence(_first, least(_first + {_RANGE_CHUNK_SIZE}, _count) - 1))"
    )
    repartitioned_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(name, indices).drop("_count", "_first")
