"""Audit the completeness and timeliness of facility reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.columns import percent
from tritally.functions.periods import month_code, period_end
from tritally.operators.series import monthly_khis_facts
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables


def reporting_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the percentage of expected KHIS reports each facility submitted, and its longest reporting gap.

    A facility is expected to report every month from its first report through the latest report of any facility.
    """
    facility_window = Window.partitionBy("org_unit").orderBy("month")
    facility_stats = checkpoint(
        monthly_khis_facts(Tables(spark, data_dir)["data_values"])
        .select("org_unit", "month")
        .distinct()
        .withColumn(
            "skipped", F.col("month") - F.lag("month").over(facility_window) - 1
        )
        .groupBy("org_unit")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("CAST(count(*) AS int) AS reported_months"),
            F.expr("max(skipped) AS most_skipped"),
        )
    )
    latest_month = F.lit(facility_stats.agg(F.max("last_month")).first()[0]).cast("int")
    expected_months = latest_month - F.col("first_month") + 1
    return facility_stats.select(
        "org_unit",
        month_code("first_month").alias("first_period"),
        month_code("last_month").alias("last_period"),
        expected_months.alias("expected_months"),
        "reported_months",
        percent("reported_months", expected_months).alias("completeness_pct"),
        F.greatest("most_skipped", latest_month - F.col("last_month")).alias(
            "longest_gap"
        ),
    )


def reporting_timeliness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the delay in days from period end to report creation, to help schedule loads and reloads.

    The exact median is computed from a frequency table of delays rather than from individual reports.
    """
    period_key = ["source_system", "period_code"]
    return (
        Tables(spark, data_dir)["data_values"]
        .where("org_unit IS NOT NULL AND created IS NOT NULL")
        .groupBy(*period_key, "org_unit", "attribute_combo")
        .agg(F.expr("CAST(min(created) AS date) AS begun_on"))
        .groupBy(
            *period_key,
            F.datediff("begun_on", period_end("period_code")).alias("delay"),
        )
        .agg(F.expr("count(*) AS reports"))
        .where("delay IS NOT NULL")
        .groupBy(*period_key)
        .agg(
            F.expr("sum(reports) AS reports"),
            *(
                F.expr(f"sum(if(delay <= {days}, reports, 0)) AS within_{days}_days")
                for days in (15, 45)
            ),
            F.expr("percentile(delay, 0.5, reports) AS median_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )
