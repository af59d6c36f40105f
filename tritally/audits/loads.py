"""Audit the results of previous loads and preview the effects of upcoming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.values import parse_leading_number
from tritally.operators.ledger import COMPLETED, current_status
from tritally.operators.master import facts_of
from tritally.operators.relations import broadcast_if_small, group_wide_rows, union_all
from tritally.operators.upsert import DELIVERY_ORDER, deliveries
from tritally.presets import KHIS
from tritally.schemas import FACILITY_ELEMENT_PERIOD_KEY, FACT_KEY, ELEMENT_PERIOD_KEY
from tritally.sources.data_values import read_data_values
from tritally.sources.extracts import ExtractScope, read_extracts
from tritally.sources.responses import PAGE_KEY, validate_responses, get_failed_requests
from tritally.sources.tables import DataDir, Tables

_LEDGER_FINDING_SQL = f"""
    CASE WHEN fact_rows = 0 AND load_status = '{COMPLETED}' THEN 'completed_empty'
         WHEN fact_rows = 0 THEN 'pending'
         WHEN load_status IS DISTINCT FROM '{COMPLETED}' THEN 'unrecorded'
         WHEN surplus_rows > 0 THEN 'loaded_twice'
         ELSE 'ok' END"""

_ROUTE_FINDING_SQL = """
    CASE WHEN analytics_value IS NULL AND raw_value IS NULL THEN 'both_blank'
         WHEN analytics_value IS NULL THEN 'raw_only'
         WHEN raw_value IS NULL THEN 'analytics_only'
         WHEN abs(analytics_value - raw_value) <= 1e-6 THEN 'equal'
         ELSE 'different' END"""


def ledger_current_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each load unit's latest status from the append-only ledger. A later failure overrides a success."""
    return current_status(Tables(spark, data_dir)["load_ledger"])


def latest_load_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the timestamp and ID of the latest analytics fact per element and period, with row and facility counts."""
    return (
        Tables(spark, data_dir)["analytics_facts"]
        .groupBy(*FACILITY_ELEMENT_PERIOD_KEY, "updated_at")
        .agg(F.expr("max(fact_id) AS fact_id"), F.expr("count(*) AS fact_rows"))
        .groupBy(*ELEMENT_PERIOD_KEY)
        .agg(
            F.expr("max(struct(updated_at, fact_id)) AS newest"),
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("count(DISTINCT org_unit) AS facilities"),
        )
        .selectExpr(
            *ELEMENT_PERIOD_KEY,
            "newest.updated_at AS latest_update",
            "newest.fact_id AS latest_fact_id",
            "fact_rows",
            "facilities",
        )
    )


def ledger_fact_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the ledger with stored facts, flagging duplicate, unrecorded and completed-but-empty loads."""
    tables = Tables(spark, data_dir)
    fact_counts = (
        tables["analytics_facts"]
        .groupBy(*ELEMENT_PERIOD_KEY)
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("count(*) - count(DISTINCT org_unit) AS surplus_rows"),
        )
    )
    return (
        current_status(tables["load_ledger"].drop("updated_at"))
        .select(*ELEMENT_PERIOD_KEY, "load_status")
        .join(fact_counts, list(ELEMENT_PERIOD_KEY), "full")
        .fillna(0, ["fact_rows", "surplus_rows"])
        .withColumn("finding", F.expr(_LEDGER_FINDING_SQL))
    )


def analytics_raw_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare KHIS analytics and raw values per facility, for the element-period pairs with loaded analytics."""
    tables = Tables(spark, data_dir)
    analytics_facts = tables["analytics_facts"].select(
        *FACILITY_ELEMENT_PERIOD_KEY, "fact_id", "reported"
    )
    raw_facts = (
        facts_of(tables["data_values"], KHIS)
        .where("org_unit IS NOT NULL")
        .join(
            broadcast_if_small(analytics_facts.select(*ELEMENT_PERIOD_KEY).distinct()),
            list(ELEMENT_PERIOD_KEY),
            "semi",
        )
        .select(
            *FACILITY_ELEMENT_PERIOD_KEY,
            parse_leading_number("value_text").alias("value"),
        )
    )
    return (
        analytics_facts.unionByName(raw_facts, allowMissingColumns=True)
        .groupBy(*FACILITY_ELEMENT_PERIOD_KEY)
        .agg(
            F.expr("max_by(reported, fact_id) AS analytics_value"),
            F.expr("sum(value) AS raw_value"),
        )
        .withColumn("finding", F.expr(_ROUTE_FINDING_SQL))
    )


def refetch_list(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the pages across all feeds that never received a valid response, with the outcome of the last attempt."""
    failed_requests = get_failed_requests(
        validate_responses(Tables(spark, data_dir)["api_responses"]), PAGE_KEY
    )
    request_columns = ("source_system", "feed", "subject", "area_unit", "period_code")
    return failed_requests.select(
        *PAGE_KEY, *request_columns, "calls", "fetched_at", "http_status", "reason"
    )


def ndw_reload_diff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Diff `ndw_facts` against a full reload from the 2024 extract pages, per site, indicator and month."""
    tables = Tables(spark, data_dir)
    group_key = ["site_code", "indicator_name", "period_code"]
    pages = ExtractScope.of_year(2024).calls_in(tables["api_responses"])
    snapshots = {"old": tables["ndw_facts"], "new": read_extracts(pages)}
    count_exprs = {f"{side}_rows": f"count_if(side = '{side}')" for side in snapshots}
    total_exprs = {
        f"{side}_total": f"sum(if(side = '{side}', reported, NULL))"
        for side in snapshots
    }
    change_kind = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return (
        union_all(
            df.selectExpr(*group_key, "reported", f"'{side}' AS side")
            for side, df in snapshots.items()
        )
        .groupBy(*group_key)
        .agg(
            *(
                F.expr(agg_expr).alias(name)
                for name, agg_expr in (count_exprs | total_exprs).items()
            )
        )
        .where("old_rows != new_rows OR old_total IS DISTINCT FROM new_total")
        .selectExpr(
            *group_key, f"{change_kind} AS change_kind", *count_exprs, *total_exprs
        )
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find facts where the last delivered row overwrites a different value with a newer source `last_updated`."""
    tables = Tables(spark, data_dir)
    fact_versions = deliveries(
        tables["data_values"], read_data_values(tables["api_responses"])
    )
    return (
        group_wide_rows(
            fact_versions,
            FACT_KEY,
            F.max(F.struct(*DELIVERY_ORDER, "last_updated", "value_text")).alias(
                "kept"
            ),
            F.max(F.struct("last_updated", *DELIVERY_ORDER, "value_text")).alias(
                "newest"
            ),
        )
        .where(
            "kept.last_updated < newest.last_updated AND kept.value_text IS DISTINCT FROM newest.value_text"
        )
        .selectExpr(
            *FACT_KEY,
            "kept.value_text AS kept_value",
            "kept.last_updated AS kept_updated",
            "newest.value_text AS newest_value",
            "newest.last_updated AS newest_updated",
        )
    )
