"""Profile raw facts with fixed-size sketches, using a single scan and a shuffle that does not grow with row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.values import parse_leading_number
from tritally.operators.master import ELEMENT_KEY
from tritally.sinks.store import Store
from tritally.sources.tables import DataDir, Tables

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items bounds each count's error to 0.1% of the total rows.
_MAX_TRACKED_REPORTERS = 4000
# Midpoint between the share that must be detected (1%) and the share that can be ignored (0.5%).
_HEAVY_HITTER_THRESHOLD = 0.0075


def append_reporting_unit_sketches(facts: DataFrame, store: Store) -> None:
    """Append a row count and an HLL sketch of org units per element and period. Call once per new batch of facts."""
    sketches = (
        facts.where(
            "data_element IS NOT NULL AND period_code IS NOT NULL AND org_unit IS NOT NULL"
        ).groupBy(*ELEMENT_KEY, "period_code")
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("fact_rows"),
            F.hll_sketch_agg(F.xxhash64("org_unit"), _HLL_BITS).alias("sketch"),
        )
    )
    store.table("reporting_unit_summaries").append(sketches)


def estimate_reporting_units(store: Store) -> DataFrame:
    """Merge stored sketches to estimate the distinct org units reporting each element, per period and overall."""
    period_key = [*ELEMENT_KEY, "period_code"]
    sketches = store.table("reporting_unit_summaries").read()
    merged_sketches = sketches.groupingSets([period_key, ELEMENT_KEY], *period_key).agg(
        F.sum("fact_rows").alias("fact_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on input order. A self-union represents the same org units
    # but makes the estimate independent of row order, duplicates and partitioning.
    estimated_units = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged_sketches.select(
        *period_key, "fact_rows", estimated_units.alias("units")
    )


def approx_reporting_units(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate how many facilities report each element, per period and overall (rows with a null period)."""
    store = Store.scratch(spark)
    append_reporting_unit_sketches(Tables(spark, data_dir)["data_values"], store)
    return estimate_reporting_units(store)


def approx_value_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each element's value range and approximate p50, p90 and p99, as validation bounds for new loads."""
    return (
        Tables(spark, data_dir)["data_values"]
        .where("data_element IS NOT NULL AND value_text IS NOT NULL")
        .withColumn("value", parse_leading_number("value_text"))
        .groupBy(*ELEMENT_KEY)
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS least_value"),
            F.expr("max(value) AS greatest_value"),
            F.percentile_approx(
                "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find org units and accounts that contribute about 1% or more of a system's facts, such as hubs and bulk imports."""
    top_k = int(1 / _HEAVY_HITTER_THRESHOLD * 1.5)
    return (
        Tables(spark, data_dir)["data_values"]
        .unpivot("source_system", ["org_unit", "stored_by"], "field_name", "reporter")
        .where("reporter IS NOT NULL")
        .groupBy("source_system", "field_name")
        .agg(
            F.expr("count(*) AS rows_counted"),
            F.expr(
                f"approx_top_k(reporter, {top_k}, {_MAX_TRACKED_REPORTERS}) AS leaders"
            ),
        )
        .selectExpr(
            "source_system",
            "field_name",
            "inline(leaders) AS (reporter, estimated_rows)",
            "rows_counted",
        )
        .where(f"estimated_rows >= {_HEAVY_HITTER_THRESHOLD} * rows_counted")
    )
