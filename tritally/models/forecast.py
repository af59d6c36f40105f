"""Forecast each site's monthly counts as a benchmark for its incoming reports.

A single site has too little history to estimate seasonality, so seasonal indices are pooled across all sites. The
forecast is the site's recent deseasonalised level multiplied by the target month's seasonal index. Counts are
clipped to a band around the site's median to limit the effect of duplicate or partial reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import month_code, parse_month_number
from tritally.operators.series import site_series
from tritally.presets import NDW_HTS_TST
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables

_MIN_HISTORY_MONTHS = 6
_BAND = 0.5
_MONTHLY_DECAY = 0.9
# Weight of the no-seasonality prior, which matters only when there are few sites.
_PRIOR_WEIGHT = 10.0


def forecast_sites(
    series: DataFrame, cutoff_period: str, months_ahead: int
) -> DataFrame:
    """Forecast the `months_ahead` months after `cutoff_period` for sites with at least six months of history by then.

    Data after the cutoff only populates `actual`. `baseline` is the site's latest count as of the cutoff.
    """
    cutoff_month = parse_month_number(cutoff_period)
    series = checkpoint(series)
    site_window = Window.partitionBy("site_code")
    history = (
        series.where(f"month <= {cutoff_month}")
        .withColumns(
            {
                "usual": F.median("total").over(site_window),
                "months": F.count("*").over(site_window),
            }
        )
        .where(f"months >= {_MIN_HISTORY_MONTHS}")
        .selectExpr(
            "*",
            "month % 12 AS month_of_year",
            f"greatest(least(total, usual * (1 + {_BAND}D)), usual * (1 - {_BAND}D), 0) AS clipped",
            f"pow({_MONTHLY_DECAY}D, max(month) OVER (PARTITION BY site_code) - month) AS recency",
        )
    )
    # At most twelve rows to broadcast. Larger sites get more weight because their counts are relatively less noisy.
    seasonal_index_sql = f"(sum(clipped / sqrt(usual)) + {_PRIOR_WEIGHT}) / (sum(sqrt(usual)) + {_PRIOR_WEIGHT})"
    seasonal_indices = F.broadcast(
        history.where("usual > 0")
        .groupBy("month_of_year")
        .agg(F.expr(seasonal_index_sql).alias("season"))
    )
    return (
        history.join(seasonal_indices, "month_of_year", "left")
        .groupBy("site_code")
        .agg(
            F.expr(
                "sum(recency * clipped / coalesce(season, 1)) / sum(recency) AS level"
            ),
            F.expr("max_by(total, month) AS baseline"),
        )
        .selectExpr(
            "*",
            f"explode(sequence({cutoff_month + 1}, {cutoff_month + months_ahead})) AS month",
        )
        .withColumn("month_of_year", F.expr("month % 12"))
        .join(seasonal_indices, "month_of_year", "left")
        .join(
            series.withColumnRenamed("total", "actual"), ["site_code", "month"], "left"
        )
        .select(
            "site_code",
            month_code("month").alias("period_code"),
            "actual",
            "baseline",
            F.expr("round(level * coalesce(season, 1), 6) AS forecast"),
        )
    )


def testing_volume_forecast(
    spark: SparkSession, data_dir: DataDir, cutoff_period: str = "202406"
) -> DataFrame:
    """Forecast each site's testing volume for the three months after `cutoff_period` from its warehouse history."""
    return forecast_sites(
        site_series(Tables(spark, data_dir)["ndw_facts"], NDW_HTS_TST),
        cutoff_period,
        months_ahead=3,
    )
