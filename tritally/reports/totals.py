"""Indicator totals per site and period for each source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.periods import lookup_fiscal_quarter
from tritally.operators.indicators import indicator_totals
from tritally.operators.master import ORG_UNIT_KEY, labelled_org_units
from tritally.operators.relations import join_null_safe
from tritally.operators.rule_table import (
    RULE_MATCH_KEY,
    union_source_facts,
    build_rule_lookup,
)
from tritally.presets import DATIM, KHIS, NDW, REPORT_RULES, rules_of
from tritally.sources.tables import DataDir, Tables


def khis_indicator_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum the four KHIS indicators per site and month, matching on the form code at the end of the element name."""
    return indicator_totals(Tables(spark, data_dir), rules_of(REPORT_RULES, KHIS))


def datim_indicator_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum the three DATIM indicators per site for April to June 2024 (fiscal quarter 2024Q3)."""
    totals = indicator_totals(Tables(spark, data_dir), rules_of(REPORT_RULES, DATIM))
    fiscal_totals = totals.withColumn(
        "period_code", lookup_fiscal_quarter("period_code")
    )
    return fiscal_totals.withColumnRenamed("period_code", "fiscal_quarter")


def ndw_indicator_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum the two warehouse indicators per site and month for April to June 2024."""
    return indicator_totals(Tables(spark, data_dir), rules_of(REPORT_RULES, NDW))


def rule_table_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count and sum the facts matched by each row of `indicator_rules`, per site and period."""
    tables = Tables(spark, data_dir)
    rule_cols = ["rule_id", "source_system", "indicator_label"]
    return (
        join_null_safe(
            union_source_facts(tables), build_rule_lookup(tables), RULE_MATCH_KEY
        )
        .groupBy(*rule_cols, "org_unit", "warehouse_site", "period_code")
        .agg(F.expr("count(*) AS fact_rows"), F.expr("sum(value) AS total"))
        .join(labelled_org_units(tables), ORG_UNIT_KEY, "left")
        .groupBy(
            *rule_cols,
            F.coalesce("warehouse_site", "site_code").alias("site_code"),
            "period_code",
        )
        .agg(F.expr("sum(fact_rows) AS fact_rows"), F.expr("sum(total) AS total"))
    )
