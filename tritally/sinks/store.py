"""The output store for jobs and the storage layout of each of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tritally.session import new_scratch_path
from tritally.sinks.buckets import ROWS_PER_BUCKET, BucketSpec
from tritally.sinks.formats import PARQUET, FileFormat
from tritally.sinks.partitioning import BY_PERIOD, BY_SYSTEM_AND_PERIOD
from tritally.sinks.table import Table

# Tables that support bucketing.
_BUCKETED_TABLES = {
    "data_values": BY_SYSTEM_AND_PERIOD,
    "short_key_values": BY_SYSTEM_AND_PERIOD,
    "short_key_breakdowns": BY_SYSTEM_AND_PERIOD,
    "streamed_values": BY_SYSTEM_AND_PERIOD,
    "value_history": BY_SYSTEM_AND_PERIOD,
    "khis_master": BY_PERIOD,
    "datim_master": BY_PERIOD,
    "current_analytics_facts": BY_PERIOD,
}
_PARTITIONING = _BUCKETED_TABLES | {
    "khis_report_sums": BY_PERIOD,
    "datim_report_sums": BY_PERIOD,
    "ndw_facts": BY_PERIOD,
    "analytics_facts": BY_PERIOD,
    "county_sums": BY_PERIOD,
    "county_totals": BY_PERIOD,
}
# Tables written in micro-batches, which would otherwise accumulate small files.
_REBALANCED_TABLES = ("streamed_values", "current_analytics_facts")


class Store:
    """A root folder of committed tables. `Tables` can read it, so one job's output can be the next job's input.

    Raw facts and their derived tables are split into buckets of about `rows_per_bucket` rows. The bucket count grows
    with the data unless `buckets` fixes it. Writes shuffle by bucket only for streaming micro-batches or when a period
    has many buckets. Set `rebalance` if other writes span so many periods that they would produce small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rebalance: bool = False,
        buckets: int | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.buckets = buckets
        self.rows_per_bucket = rows_per_bucket
        self._rebalance = rebalance

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch folder, for a run whose output is temporary."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table(self, name: str, file_format: FileFormat = PARQUET) -> Table:
        """Return a handle to the table `name`, which need not exist yet."""
        rebalance = self._rebalance or name in _REBALANCED_TABLES
        return Table(
            self.spark,
            f"{self.root}/{name}",
            _PARTITIONING.get(name),
            file_format,
            rebalance,
        )

    def buckets_for(self, facts: DataFrame) -> BucketSpec:
        """Return the bucket spec for a table derived from `facts`, reusing the raw fact table's spec if it exists."""
        raw_table = self.table("data_values")
        return raw_table.buckets() if raw_table.exists() else self.fresh_buckets(facts)

    def fresh_buckets(self, facts: DataFrame) -> BucketSpec:
        """Compute the bucket spec for a new table of `facts`."""
        return BucketSpec.fitting(facts, self.buckets, self.rows_per_bucket)

    def master(self, source_system: str) -> Table:
        """Return the master table for KHIS or DATIM."""
        return self.table(f"{source_system.lower()}_master")

    def lookup_list(self, lookup: str, source_system: str) -> Table:
        """Return one source system's lookup table. Each is stored separately so that loads can fail independently."""
        return self.table(f"{lookup}/{source_system}")
