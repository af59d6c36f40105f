"""Report the accepted, rejected and per-violation row counts that the latest loads recorded at write time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tritally.jobs.analytics import load_analytics
from tritally.jobs.bookkeeping import ROW_COUNTS
from tritally.jobs.dimensions import refresh_dimensions
from tritally.session import run_concurrently
from tritally.sinks.store import Store
from tritally.sources.responses import ANALYTICS, METADATA
from tritally.sources.tables import Tables

# Maps each feed to the table whose metadata holds its row counts.
_ROW_COUNT_TABLES = {METADATA: "quarantine/metadata", ANALYTICS: "load_ledger"}


def read_recorded_row_counts(store: Store) -> DataFrame:
    """Return row counts by feed and `verdict`: `accepted`, `refused` or a violation (a row may have several)."""
    counts = {
        feed: store.table(table_name).note(ROW_COUNTS, {})
        for feed, table_name in _ROW_COUNT_TABLES.items()
    }
    rows = [
        (feed, verdict, count)
        for feed, feed_counts in counts.items()
        for verdict, count in feed_counts.items()
        if count
    ]
    return store.spark.createDataFrame(
        rows, "feed string, verdict string, row_count bigint"
    )


def load_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed lookups and analytics tables, and return the row counts recorded by both loads."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: refresh_dimensions(tables, store),
        lambda: load_analytics(tables, store),
    )
    return read_recorded_row_counts(store)
