"""Propagate new and corrected values from API responses through the fact and master tables to the published report.

Each table commits its upstream progress atomically with its rows. After a crash, every table resumes where it
stopped, and a replayed batch is applied only once. A batch rewrites and re-aggregates only the buckets that
contain changed rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tritally.jobs.data_values import start_facts
from tritally.jobs.masters import sync_masters
from tritally.jobs.report import refresh_report, report_table, warehouse_sums
from tritally.operators.indicators import Rules
from tritally.presets import FISCAL_QUARTERS, REPORT_RULES
from tritally.session import run_concurrently
from tritally.sinks.store import Store
from tritally.sources.tables import Tables
from tritally.streaming.facts import merge_streamed_values, start_data_values_upsert
from tritally.streaming.runner import read_stream


def start_corrections(
    responses: DataFrame,
    tables: Tables,
    store: Store,
    rules: Rules = REPORT_RULES,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the report from the store's facts, then republish it after upserting each batch of `responses`.

    A store with no facts is seeded from `tables`, which also provides the lookups and warehouse facts. A
    correction, even to null, retracts the previous value from every aggregate. The highest `response_id` takes
    precedence regardless of read order. Lookups refreshed while the stream runs take effect from the next batch.
    """
    warehouse_totals, _ = run_concurrently(
        store.spark,
        lambda: warehouse_sums(tables["ndw_facts"], rules),
        lambda: start_facts(tables, store),
    )

    def publish_report() -> None:
        merge_streamed_values(tables, store)
        sync_masters(tables.reopened(), store, fiscal_quarters)
        refresh_report(warehouse_totals, store, rules)

    publish_report()
    return start_data_values_upsert(
        responses, store, interval, after_batch=publish_report
    )


def stream_corrections_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into the stored facts and return the published report."""
    store = Store.scratch(spark)
    start_corrections(
        read_stream(spark, data_dir, "api_responses"), Tables(spark, data_dir), store
    ).awaitTermination()
    return report_table(store).read()
