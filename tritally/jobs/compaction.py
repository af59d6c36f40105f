"""Compact the append-only analytics table by removing rows superseded by later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.jobs.analytics import working_facts
from tritally.operators.relations import broadcast_if_small, get_latest_rows
from tritally.schemas import FACILITY_ELEMENT_PERIOD_KEY
from tritally.sinks.store import Store
from tritally.sources.tables import Tables


def compact_analytics(tables: Tables, store: Store) -> DataFrame:
    """Keep the most recently loaded row per facility, element and month, and return the deduplicated table.

    Only month partitions with duplicates are rewritten. A missing table is initialized from `tables`. The result
    adds `copies`, the original row count per key, and `conflicting`, which flags keys whose reported values
    differed. A null is treated as distinct from any number.
    """
    table = store.table("analytics_facts")
    facts_df = working_facts(tables, store)
    duplicates_df = (
        facts_df.groupBy(*FACILITY_ELEMENT_PERIOD_KEY)
        .agg(
            F.expr("max(fact_id) AS fact_id"),
            F.expr("count(*) AS copies"),
            F.expr(
                "min(reported) < max(reported) OR count(reported) NOT IN (0, count(*)) AS conflicting"
            ),
        )
        .where("copies > 1")
        .select("period_code", "fact_id", "copies", "conflicting")
    )
    duplicates_df = broadcast_if_small(duplicates_df)
    affected_partitions = table.partitions_of(duplicates_df) if table.exists() else []
    source_df = table.read(affected_partitions) if table.exists() else facts_df
    table.replace_partitions(
        get_latest_rows(source_df, FACILITY_ELEMENT_PERIOD_KEY, "fact_id").select(
            *source_df.columns
        ),
        affected_partitions,
    )
    compacted_df = table.read().join(
        duplicates_df.drop("period_code"), "fact_id", "left"
    )
    return compacted_df.fillna({"copies": 1, "conflicting": False})


def analytics_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored analytics facts in a scratch store, and return them with duplicate statistics."""
    return compact_analytics(Tables(spark, data_dir), Store.scratch(spark)).select(
        *FACILITY_ELEMENT_PERIOD_KEY,
        "fact_id",
        "site_code",
        "reported",
        "updated_at",
        "copies",
        "conflicting",
    )
