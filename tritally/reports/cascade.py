"""Care cascade reports, from testing to treatment retention, based on warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.columns import percent
from tritally.functions.periods import fiscal_year
from tritally.operators.series import warehouse_series
from tritally.presets import NDW_TX_CURR, POSITIVE, NDW_TX_NEW, NDW_HTS_TST
from tritally.sources.tables import DataDir, Tables


def care_cascade(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count people tested, found positive and started on treatment per county and month, with fiscal YTD starts."""
    stages = {"tested": NDW_HTS_TST, "positive": POSITIVE, "started": NDW_TX_NEW}
    county = F.expr(
        "coalesce(nullif(upper(trim(county_name)), ''), 'UNKNOWN') AS county"
    )
    ytd_window = Window.partitionBy("county", "fiscal_year").orderBy("month")
    return (
        warehouse_series(Tables(spark, data_dir)["ndw_facts"], county, stages)
        .fillna(0, list(stages))
        .withColumn("fiscal_year", fiscal_year("month"))
        .select(
            "county",
            "period_code",
            "fiscal_year",
            *stages,
            percent("positive", "tested").alias("yield_pct"),
            percent("started", "positive").alias("linkage_pct"),
            F.sum("started").over(ytd_window).alias("started_ytd"),
        )
    )


def treatment_cohort_losses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly treatment losses per site: last month's patient count plus new starts, minus this month's."""
    facts = Tables(spark, data_dir)["ndw_facts"].where("site_code IS NOT NULL")
    previous_month_window = (
        Window.partitionBy("site_code").orderBy("month").rangeBetween(-1, -1)
    )
    return (
        warehouse_series(
            facts, "site_code", {"on_treatment": NDW_TX_CURR, "started": NDW_TX_NEW}
        )
        .where("on_treatment IS NOT NULL")
        .fillna(0, ["started"])
        .withColumn("previous", F.max("on_treatment").over(previous_month_window))
        .select(
            "site_code",
            "period_code",
            "on_treatment",
            "started",
            "previous",
            F.expr("previous + started - on_treatment AS lost"),
            percent("on_treatment", F.expr("previous + started")).alias(
                "retention_pct"
            ),
        )
    )
