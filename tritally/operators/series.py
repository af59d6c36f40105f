"""Monthly time series. Each has one row per calendar month, so its window partition stays small at any scale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName
from tritally.functions.periods import is_month, month_number
from tritally.operators.master import facts_of
from tritally.presets import KHIS


def warehouse_series(
    ndw_facts: DataFrame, group_col: ColumnOrName, indicators: Mapping[str, str]
) -> DataFrame:
    """Sum reported counts by `group_col` and valid month, with one column per indicator (null if none reported)."""
    indicator = F.upper("indicator_name")
    sums = [
        F.sum(F.when(indicator == code, F.col("reported"))).alias(column)
        for column, code in indicators.items()
    ]
    return (
        ndw_facts.where(
            indicator.isin(list(indicators.values())) & is_month("period_code")
        )
        .groupBy(group_col, "period_code")
        .agg(*sums)
        .withColumn("month", month_number("period_code"))
    )


def site_series(ndw_facts: DataFrame, indicator: str) -> DataFrame:
    """Return `site_code`, `month` and `total` for each month in which a site reported a count for the indicator."""
    reported_facts = ndw_facts.dropna(subset=["site_code", "reported"])
    return warehouse_series(reported_facts, "site_code", {"total": indicator}).drop(
        "period_code"
    )


def monthly_khis_facts(data_values: DataFrame) -> DataFrame:
    """Filter to KHIS facts with an org unit and a valid month, and add the `month` number."""
    facts = facts_of(data_values, KHIS).where(
        F.isnotnull("org_unit") & is_month("period_code")
    )
    return facts.withColumn("month", month_number("period_code"))
