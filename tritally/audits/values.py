"""Detect unparseable values, outliers and copied reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import month_code
from tritally.functions.values import parse_leading_number, value_class
from tritally.operators.series import monthly_khis_facts
from tritally.sources.tables import DataDir, Tables

_SERIES_KEY = ["org_unit", "data_element"]
_REPORTER_KEY = ["org_unit", "attribute_combo"]


def value_text_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize how `value_text` parses for each element, showing text that is truncated or treated as zero in sums."""
    value_counts = (
        Tables(spark, data_dir)["data_values"]
        .groupBy("source_system", "data_element", "value_text")
        .count()
    )
    return value_counts.groupBy(
        "source_system", "data_element", value_class("value_text").alias("value_class")
    ).agg(
        F.sum("count").alias("fact_rows"),
        F.sum(parse_leading_number("value_text") * F.col("count")).alias("total"),
        F.min("value_text").alias("example"),
    )


def monthly_value_outliers(
    spark: SparkSession,
    data_dir: DataDir,
    min_months: int = 6,
    mad_threshold: float = 5,
) -> DataFrame:
    """Find likely data entry errors: monthly KHIS values far from the facility's median for that element.

    Distance is measured in median absolute deviations (MAD). The MAD has a lower bound of 1 so that small
    changes in a nearly constant series are not flagged.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    return (
        monthly_khis_facts(Tables(spark, data_dir)["data_values"])
        .where("data_element IS NOT NULL AND value_text IS NOT NULL")
        .groupBy(*_SERIES_KEY, "period_code")
        .agg(F.sum(parse_leading_number("value_text")).alias("total"))
        .withColumns(
            {
                "series_median": F.median("total").over(series_window),
                "months": F.count("*").over(series_window),
            }
        )
        .where(F.col("months") >= min_months)
        .withColumn(
            "deviation",
            F.expr("median(abs(total - series_median))").over(series_window),
        )
        .where(
            F.expr("abs(total - series_median)")
            > F.expr("greatest(deviation, 1)") * mad_threshold
        )
        .withColumn("score", F.expr("(total - series_median) / greatest(deviation, 1)"))
        .drop("months")
    )


def find_copied_reports(data_values: DataFrame, min_entries: int = 5) -> DataFrame:
    """Find monthly KHIS reports with the same set of entries as the previous month.

    To avoid collecting or hashing whole reports, collect the months in which each entry occurs. Two reports
    are equal if they have the same entry count and every entry in the later one also occurs a month earlier.
    """
    entries = (
        monthly_khis_facts(data_values)
        .where("attribute_combo IS NOT NULL")
        .groupBy(*_REPORTER_KEY, "data_element", "category_combo", "value_text")
        .agg(F.collect_set("month").alias("months"))
        .selectExpr(*_REPORTER_KEY, "months", "explode(months) AS month")
    )
    reporter_window = Window.partitionBy(*_REPORTER_KEY).orderBy("month")
    is_copy = F.col("all_carried") & (
        F.col("entries") == F.lag("entries").over(reporter_window)
    )
    return (
        entries.groupBy(*_REPORTER_KEY, "month")
        .agg(
            F.expr("CAST(count(*) AS int) AS entries"),
            F.expr("every(array_contains(months, month - 1)) AS all_carried"),
        )
        .withColumn("is_copy", is_copy)
        .withColumn(
            "original", F.expr("max(if(is_copy, NULL, month))").over(reporter_window)
        )
        .where(F.col("is_copy") & (F.col("entries") >= min_entries))
        .select(
            *_REPORTER_KEY,
            month_code("month").alias("period_code"),
            month_code("original").alias("original_period"),
            "entries",
        )
    )


def copied_monthly_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return KHIS reports that duplicate the previous month's values, with the month they were originally copied from."""
    return find_copied_reports(Tables(spark, data_dir)["data_values"])
