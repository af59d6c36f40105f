"""Streaming aggregations for the concordance report and county totals of analytics facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tritally.functions.values import parse_leading_number
from tritally.jobs.report import report_table, write_report
from tritally.operators.concordance import compare_sites
from tritally.operators.indicators import (
    Rules,
    select_raw_facts,
    select_warehouse_facts,
)
from tritally.operators.master import labelled_org_units
from tritally.operators.relations import get_latest_rows, union_all
from tritally.presets import NDW, REPORT_RULES
from tritally.schemas import FACILITY_ELEMENT_PERIOD_KEY, ELEMENT_PERIOD_KEY
from tritally.session import materialize, run_concurrently
from tritally.sinks.store import Store
from tritally.sources.tables import Tables
from tritally.streaming.runner import (
    LAST_BATCH_KEY,
    MergeOnReadTable,
    is_batch_committed,
    read_stream,
    start_foreach_batch,
)

_COUNTY_KEY = ("county_name", *ELEMENT_PERIOD_KEY)
# Aggregates over the current rows: row count, count of non-null `reported` values, and their sum.
_COUNTY_SUMS = ("facilities", "counted", "total")


def start_concordance(
    raw_facts: DataFrame,
    ndw_facts: DataFrame,
    lookups: Tables,
    store: Store,
    rules: Rules = REPORT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish the concordance report after each batch from either stream.

    Spark's state store holds one running sum per system, indicator and reporter (the org unit of a raw fact, or
    the site of a warehouse fact). Each batch emits only the updated sums, so site codes are looked up only for
    those rows.
    """
    key = ["source_system", "indicator", "reporter"]
    raw = select_raw_facts(raw_facts, lookups, rules).withColumns(
        {"reporter": F.col("org_unit"), "value": parse_leading_number("value_text")}
    )
    warehouse = select_warehouse_facts(ndw_facts, rules).withColumn(
        "reporter", F.col("site_code")
    )
    values = raw.select(*key, "value").unionByName(warehouse.select(*key, "value"))
    org_units = labelled_org_units(lookups).withColumnRenamed("org_unit", "reporter")
    reporter_sums = MergeOnReadTable(store.table("reporter_sums"), key, ["batch_id"])

    def publish_report(updated_sums: DataFrame, batch_id: int) -> None:
        # Spark commits state only after the batch is consumed, so materialize it even if it is a replay.
        enriched_sums = materialize(updated_sums).join(
            org_units, ["source_system", "reporter"], "left"
        )
        site_code_expr = (
            f"if(source_system = '{NDW}', reporter, site_code) AS site_code"
        )
        reporter_sums.add(
            enriched_sums.selectExpr(
                *key, site_code_expr, "value", f"{batch_id}L AS batch_id"
            ),
            batch_id,
        )
        write_report(compare_sites(reporter_sums.read()), store)

    running_sums = values.groupBy(*key).agg(F.sum("value").alias("value"))
    return start_foreach_batch(
        running_sums,
        publish_report,
        store,
        "concordance_report",
        interval,
        output_mode="update",
    )


def _compute_signed_deltas(facts: DataFrame, sign: int) -> DataFrame:
    """Return each fact's contribution to `_COUNTY_SUMS`. Use a `sign` of 1 to add it or -1 to retract it."""
    exprs = ("1L", "bigint(reported IS NOT NULL)", "coalesce(reported, 0L)")
    return facts.selectExpr(
        *_COUNTY_KEY,
        *(f"{sign} * {expr} AS {name}" for name, expr in zip(_COUNTY_SUMS, exprs)),
    )


def start_county_totals(
    analytics_facts: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `county_totals` as reloads replace previously reported facility values.

    A replaced value must be retracted, possibly from a different county, so each facility's current row is
    stored. This state is as large as the facts, so it is kept in a table rather than in executor memory. Each batch
    looks up its facilities in their buckets and applies the deltas to the sums before appending its own rows, so a
    replayed batch still finds the rows it replaces.
    """
    facts_table = store.table("current_analytics_facts")
    current_facts = MergeOnReadTable(
        facts_table,
        FACILITY_ELEMENT_PERIOD_KEY,
        ["fact_id"],
        buckets_for=store.fresh_buckets,
    )
    sums_table = store.table("county_sums")
    totals_table = store.table("county_totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            get_latest_rows(batch_df, FACILITY_ELEMENT_PERIOD_KEY, "fact_id")
        )
        affected_months = sums_table.partitions_of(updates)
        if not is_batch_committed(sums_table, batch_id):
            contributions = [_compute_signed_deltas(updates, 1)]
            if sums_table.exists():
                previous_rows = materialize(
                    current_facts.read_for(
                        updates, current_facts.table.partitions_of(updates)
                    )
                )
                latest_rows = get_latest_rows(
                    previous_rows.unionByName(updates),
                    FACILITY_ELEMENT_PERIOD_KEY,
                    "fact_id",
                )
                contributions = [
                    sums_table.read(affected_months),
                    _compute_signed_deltas(previous_rows, -1),
                    _compute_signed_deltas(latest_rows, 1),
                ]
            updated_sums = (
                union_all(contributions)
                .groupBy(*_COUNTY_KEY)
                .agg(*(F.sum(name).alias(name) for name in _COUNTY_SUMS))
            )
            sums_table.replace_partitions(
                updated_sums.where("facilities > 0"),
                affected_months,
                {LAST_BATCH_KEY: batch_id},
            )
        totals = sums_table.read(affected_months).selectExpr(
            *_COUNTY_KEY, "facilities", "if(counted > 0, total, NULL) AS total"
        )
        run_concurrently(
            store.spark,
            lambda: totals_table.replace_partitions(totals, affected_months),
            lambda: current_facts.add(updates, batch_id),
        )

    projected_facts = analytics_facts.select(
        *FACILITY_ELEMENT_PERIOD_KEY, "fact_id", "county_name", "reported"
    )
    return start_foreach_batch(
        projected_facts, process_batch, store, "county_totals", interval
    )


def stream_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored raw and warehouse facts and return the concordance report."""
    store = Store.scratch(spark)
    raw_facts, ndw_facts = (
        read_stream(spark, data_dir, table) for table in ("data_values", "ndw_facts")
    )
    start_concordance(
        raw_facts, ndw_facts, Tables(spark, data_dir), store
    ).awaitTermination()
    return report_table(store).read()


def stream_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored analytics facts and return the county totals."""
    store = Store.scratch(spark)
    start_county_totals(
        read_stream(spark, data_dir, "analytics_facts"), store
    ).awaitTermination()
    return store.table("county_totals").read()
