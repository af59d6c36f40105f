"""Hash bucketing within each period, so that an update rewrites one bucket instead of a multi-terabyte period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName
from tritally.operators.relations import estimate_size_bytes

# About 100 MB of raw facts.
ROWS_PER_BUCKET = 8_000_000
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class BucketSpec:
    """Hashes rows into `count` buckets by org unit, since corrections and new codes arrive per facility.

    `hubs` lists the skewed org units that would overflow a bucket. Their rows are hashed by org unit and data element.
    """

    count: int = 1
    hubs: tuple[str, ...] = ()

    def __post_init__(self):
        if self.count < 1:
            raise ValueError("A table has at least one bucket.")

    @classmethod
    def fitting(
        cls,
        facts: DataFrame,
        count: int | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> BucketSpec:
        """Derive a bucket spec from `facts`. By default, the bucket count is sized for the largest period.

        An org unit is skewed if it exceeds one bucket's share of all rows, so there are fewer skewed keys than buckets.
        """
        if count is None:
            count = estimate_bucket_count(facts, "period_code", rows_per_bucket)
        if count == 1:
            return cls()
        skewed_keys = (
            facts.groupBy(_org_unit_key())
            .count()
            .where(F.col("count") > facts.count() / count)
        )
        return cls(count, tuple(sorted(row[0] for row in skewed_keys.collect())))

    def is_hub(self) -> Column:
        """Return whether a row's org unit is a skewed key that is spread across buckets."""
        return _org_unit_key().isin(list(self.hubs))

    def of_row(self) -> Column:
        """Return a row's bucket ID. A fact, its master row and its history all map to the same bucket."""
        return F.pmod(
            F.xxhash64("org_unit", F.when(self.is_hub(), F.col("data_element"))),
            F.lit(self.count),
        )


def estimate_bucket_count(
    df: DataFrame, group_col: ColumnOrName, rows_per_bucket: int
) -> int:
    """Return the bucket count for the largest group. Inputs of at most `rows_per_bucket` bytes skip the row count."""
    if estimate_size_bytes(df) <= rows_per_bucket:
        return 1
    max_group_rows = (
        df.groupBy(group_col).count().selectExpr("coalesce(max(count), 1)").first()[0]
    )
    return min(-(-max_group_rows // rows_per_bucket), _MAX_BUCKETS)


def _org_unit_key() -> Column:
    return F.coalesce("org_unit", F.lit(""))
