"""Imputation of monthly site reports that are missing from the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import month_code, parse_month_number
from tritally.operators.series import site_series
from tritally.presets import NDW_TX_CURR
from tritally.sources.tables import DataDir, Tables

_NEIGHBOURS_EACH_SIDE = 3
_OUTLIER_THRESHOLD = 0.2
# A neighbour this many months further away than an adjacent one gets half the weight.
_HALF_LIFE_MONTHS = 2


def _weighted_sum(
    neighbours: Column, value_fn: Callable[[Column], Column | int]
) -> Column:
    def accumulate(acc: Column, neighbour: Column) -> Column:
        return acc + value_fn(neighbour) / (
            F.abs(neighbour.month - F.col("month")) + (_HALF_LIFE_MONTHS - 1)
        )

    return F.aggregate(neighbours, F.lit(0.0), accumulate)


def impute_missing_months(series: DataFrame) -> DataFrame:
    """Return an `estimate` for each missing month between a site's first and last month in `series`.

    Snapshot indicators change slowly, so the estimate is an inverse-distance weighted mean of the nearest
    observed months. Outliers relative to their weighted median, such as a month submitted twice, are excluded.
    """
    site_window = Window.partitionBy("site_code").orderBy("month")
    neighbour_window = site_window.rowsBetween(
        1 - _NEIGHBOURS_EACH_SIDE, _NEIGHBOURS_EACH_SIDE
    )
    gaps = (
        series.withColumns(
            {
                "next_month": F.lead("month").over(site_window),
                "neighbours": F.collect_list(F.struct("month", "total")).over(
                    neighbour_window
                ),
            }
        )
        .where("next_month > month + 1")
        .selectExpr(
            "site_code",
            "neighbours",
            "explode(sequence(month + 1, next_month - 1)) AS month",
        )
    )
    neighbours = F.col("neighbours")
    inliers = F.col("trusted")
    median = F.col("median")

    def with_total_distance(candidate: Column) -> Column:
        distance = _weighted_sum(
            neighbours, lambda other: F.abs(other.total - candidate.total)
        )
        return F.struct(distance.alias("distance"), candidate.total.alias("total"))

    def is_near_median(neighbour: Column) -> Column:
        return F.abs(neighbour.total - median) <= _OUTLIER_THRESHOLD * F.abs(median)

    mean = _weighted_sum(inliers, lambda neighbour: neighbour.total) / _weighted_sum(
        inliers, lambda _: 1
    )
    return (
        gaps.withColumn(
            "median", F.array_min(F.transform(neighbours, with_total_distance)).total
        )
        .withColumn("trusted", F.filter(neighbours, is_near_median))
        .select("site_code", "month", F.greatest(mean, F.lit(0.0)).alias("estimate"))
    )


def missing_report_imputation(
    spark: SparkSession, data_dir: DataDir, hidden_period: str = "202403"
) -> DataFrame:
    """Impute treatment counts for missing months, holding out `hidden_period` to measure the error."""
    series = site_series(Tables(spark, data_dir)["ndw_facts"], NDW_TX_CURR)
    is_holdout = F.col("month") == parse_month_number(hidden_period)
    holdout = series.where(is_holdout).withColumnRenamed("total", "actual")
    return (
        impute_missing_months(series.where(~is_holdout))
        .join(holdout, ["site_code", "month"], "left")
        .select(
            "site_code", month_code("month").alias("period_code"), "actual", "estimate"
        )
    )
