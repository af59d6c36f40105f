"""Audit published report totals for excluded data and for contributions that are not like-for-like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.columns import percent
from tritally.functions.labels import is_placeholder_code
from tritally.functions.values import parse_leading_number
from tritally.operators.concordance import REPORT_KEY
from tritally.operators.indicators import select_raw_facts, select_site_values
from tritally.operators.master import ORG_UNIT_KEY, labelled_org_units
from tritally.presets import (
    COMPARED_SOURCES,
    KHIS,
    REPORT_MONTHS,
    REPORT_RULES,
    rules_of,
)
from tritally.schemas import FACT_KEY
from tritally.sources.tables import DataDir, Tables


def khis_figure_bridge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break each published KHIS total into its `like_for_like` component and two sources of overcounting.

    `other_periods` comes from rules that sum every loaded month, whereas the other systems report one
    quarter. `superseded` comes from rows in that quarter that have a later row with the same key. If these
    two components explain a site's discrepancy, the site's own counts are not at fault.
    """
    tables = Tables(spark, data_dir)
    value = parse_leading_number("value_text")
    in_quarter = F.col("period_code").isin(*REPORT_MONTHS)
    components = {
        "published": F.col("all_rows"),
        "other_periods": F.when(in_quarter, 0.0).otherwise(F.col("all_rows")),
        "superseded": F.when(in_quarter, F.expr("all_rows - last_row")).otherwise(0.0),
        "like_for_like": F.when(in_quarter, F.col("last_row")).otherwise(0.0),
    }
    return (
        select_raw_facts(tables["data_values"], tables, rules_of(REPORT_RULES, KHIS))
        .withColumn("value", F.coalesce(value, F.lit(0.0)))
        .groupBy("indicator", *FACT_KEY)
        .agg(
            F.expr("sum(value) AS all_rows"),
            F.expr("max_by(value, data_id) AS last_row"),
        )
        .groupBy("indicator", *ORG_UNIT_KEY)
        .agg(*(F.sum(component).alias(name) for name, component in components.items()))
        .join(labelled_org_units(tables).where("site_code IS NOT NULL"), ORG_UNIT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(*(F.sum(name).alias(name) for name in components))
    )


def unlinked_volume_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each system's indicator totals by link status to show how much the report can compare.

    The report drops `no_code` rows and merges sites that share a `placeholder_code` (empty or all zeros).
    KHIS is the baseline for every ratio, so a value is `matched` only if both KHIS and another system report it.
    Otherwise, KHIS values are `unmatched` and values from other systems are `no_baseline`. Indicators defined
    by only one system are `not_compared`.
    """
    indicator_key = ["source_system", "indicator"]
    site_window = Window.partitionBy(*REPORT_KEY)
    compared_indicators = {
        rule.indicator for rule in rules_of(REPORT_RULES, *COMPARED_SOURCES)
    }
    link_status = (
        F.when(F.isnull("site_code"), "no_code")
        .when(is_placeholder_code("site_code"), "placeholder_code")
        .when(~F.col("indicator").isin(compared_indicators), "not_compared")
        .when(~F.col("has_baseline"), "no_baseline")
        .when(F.col("systems") == 1, "unmatched")
        .otherwise("matched")
    )
    return (
        select_site_values(Tables(spark, data_dir), REPORT_RULES)
        .groupBy(*indicator_key, "site_code")
        .agg(F.sum("value").alias("value"))
        .withColumn("systems", F.count("*").over(site_window))
        .withColumn(
            "has_baseline", F.bool_or(F.col("source_system") == KHIS).over(site_window)
        )
        .groupBy(*indicator_key, link_status.alias("link"))
        .agg(
            F.expr("count(site_code) AS site_codes"),
            F.expr("coalesce(sum(value), 0) AS total"),
        )
        .withColumn(
            "share_pct",
            percent("total", F.sum("total").over(Window.partitionBy(*indicator_key))),
        )
    )
