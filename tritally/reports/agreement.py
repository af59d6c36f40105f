"""Reports on concordance and discrepancies between the source systems over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.columns import percent
from tritally.functions.values import parse_leading_number
from tritally.operators.concordance import (
    REPORT_KEY,
    unpivot_against_khis,
    monthly_sums,
    percent_of_baseline,
    quarterly_sums,
)
from tritally.operators.indicators import select_raw_facts, select_warehouse_facts
from tritally.operators.master import ORG_UNIT_KEY, labelled_org_units
from tritally.operators.relations import group_wide_rows
from tritally.operators.upsert import DELIVERY_ORDER, deliveries
from tritally.presets import RAW_SOURCES, REPORT_RULES
from tritally.schemas import FACT_KEY
from tritally.session import checkpoint
from tritally.sources.data_values import read_data_values
from tritally.sources.tables import DataDir, Tables

_INDICATOR_QUARTER_KEY = ["indicator", "fiscal_quarter"]

_AGREEMENT_BAND_SQL = """
    CASE WHEN khis IS NULL AND other IS NULL THEN 'neither'
         WHEN khis IS NULL THEN 'no_baseline'
         WHEN other IS NULL THEN 'not_reported'
         WHEN other = khis THEN 'equal'
         WHEN 20 * abs(other - khis) <= abs(khis) THEN 'within_5'
         WHEN 10 * abs(other - khis) <= abs(khis) THEN 'within_10'
         WHEN other < khis THEN 'under'
         ELSE 'over' END"""

# Differences below this tolerance are floating-point error caused by summation order.
_SUM_TOLERANCE = 1e-6


def quarterly_concordance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the three systems like for like per fiscal quarter. A missing report is null, never 0."""
    sums = quarterly_sums(Tables(spark, data_dir))
    return sums.withColumns(
        {f"{source}_pct": percent(source, "khis") for source in ("datim", "ndw")}
    )


def monthly_concordance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare KHIS with the warehouse per month, and over the months both reported in a rolling three-month window."""
    rolling_window = (
        Window.partitionBy(*REPORT_KEY).orderBy("month").rangeBetween(-2, 0)
    )
    rolling_khis, rolling_ndw = (
        F.expr(f"sum(if(discordant IS NULL, NULL, {source}))").over(rolling_window)
        for source in ("khis", "ndw")
    )
    return monthly_sums(Tables(spark, data_dir)).select(
        *REPORT_KEY,
        "period_code",
        "khis",
        "ndw",
        percent("ndw", "khis").alias("ndw_pct"),
        percent(rolling_ndw, rolling_khis).alias("rolling_pct"),
        "discordant",
    )


def concordance_agreement_bands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count sites per agreement band: matching KHIS, below it, above it or missing."""
    comparison_window = Window.partitionBy(*_INDICATOR_QUARTER_KEY, "compared")
    return (
        unpivot_against_khis(quarterly_sums(Tables(spark, data_dir)))
        .groupBy(
            *_INDICATOR_QUARTER_KEY,
            "compared",
            F.expr(_AGREEMENT_BAND_SQL).alias("band"),
        )
        .agg(F.count("*").alias("sites"))
        .withColumn(
            "share_pct", percent("sites", F.sum("sites").over(comparison_window))
        )
    )


def top_discordant_sites(
    spark: SparkSession, data_dir: DataDir, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` sites by gap between systems per indicator and quarter, with their cumulative gap share."""
    gaps = checkpoint(
        quarterly_sums(Tables(spark, data_dir))
        .withColumn(
            "gap", F.expr("greatest(khis, datim, ndw) - least(khis, datim, ndw)")
        )
        .where("greatest(khis, datim, ndw) > least(khis, datim, ndw)")
    )
    gap_totals = gaps.groupBy(*_INDICATOR_QUARTER_KEY).agg(
        F.sum("gap").alias("all_gaps")
    )
    # Rank separately, before the cumulative sum, so that each task keeps only its own top N rows.
    rank_window = Window.partitionBy(*_INDICATOR_QUARTER_KEY).orderBy(
        F.desc("gap"), "site_code"
    )
    top_sites = gaps.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    cumulative = top_sites.withColumn(
        "so_far",
        F.sum("gap").over(Window.partitionBy(*_INDICATOR_QUARTER_KEY).orderBy("place")),
    )
    cumulative_pct = percent("so_far", "all_gaps").alias("cumulative_pct")
    return cumulative.join(gap_totals, _INDICATOR_QUARTER_KEY).select(
        *_INDICATOR_QUARTER_KEY,
        "place",
        "site_code",
        "khis",
        "datim",
        "ndw",
        "gap",
        cumulative_pct,
    )


def discordance_streaks(
    spark: SparkSession, data_dir: DataDir, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months in which KHIS and the warehouse differ by more than 10%."""
    month_window = Window.partitionBy(*REPORT_KEY).orderBy("month")
    direction = "CASE WHEN every(ndw < khis) THEN 'under' WHEN every(ndw > khis) THEN 'over' ELSE 'mixed' END"
    return (
        monthly_sums(Tables(spark, data_dir))
        .where("discordant")
        # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the streak.
        .withColumn("streak", F.col("month") - F.row_number().over(month_window))
        .groupBy(*REPORT_KEY, "streak")
        .agg(
            F.expr("min(period_code) AS first_period"),
            F.expr("max(period_code) AS last_period"),
            F.expr("CAST(count(*) AS int) AS month_count"),
            F.expr("sum(ndw - khis) AS net_gap"),
            F.expr(direction).alias("direction"),
        )
        .where(F.col("month_count") >= min_months)
        .drop("streak")
    )


def concordance_restatement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the published figures that will change once the landed data values are loaded."""
    tables = Tables(spark, data_dir)
    fact_versions = deliveries(
        tables["data_values"], read_data_values(tables["api_responses"])
    )
    # Rules depend only on key columns, so facts that match no rule can be filtered out before the merge.
    matched = select_raw_facts(fact_versions, tables, REPORT_RULES).withColumn(
        "value", parse_leading_number("value_text")
    )
    per_key = group_wide_rows(
        matched,
        [*FACT_KEY, "indicator"],
        F.expr("sum(value) FILTER (WHERE NOT is_arrival) AS before"),
        F.max_by("value", F.struct(*DELIVERY_ORDER)).alias("after"),
        F.expr("count_if(NOT is_arrival) AS stored"),
    )
    raw_totals = (
        per_key.groupBy(*ORG_UNIT_KEY, "indicator")
        .agg(*(F.sum(name).alias(name) for name in ("before", "after", "stored")))
        .join(labelled_org_units(tables), ORG_UNIT_KEY)
    )
    # Warehouse figures do not change. They only determine whether a site was already in the report.
    warehouse = select_warehouse_facts(tables["ndw_facts"], REPORT_RULES).selectExpr(
        *REPORT_KEY, "1L AS stored"
    )

    def sum_for_system(system: str, phase: str) -> Column:
        total = F.expr(
            f"coalesce(sum({phase}) FILTER (WHERE source_system = '{system}'), 0D)"
        )
        return (
            F.when(F.sum("stored") > 0, total) if phase == "before" else total
        ).alias(f"{system.lower()}_{phase}")

    phases = ("before", "after")
    ratios = {
        phase: percent_of_baseline(f"datim_{phase}", f"khis_{phase}")
        for phase in phases
    }
    has_changed = f"greatest(abs(khis_after - khis_before), abs(datim_after - datim_before)) > {_SUM_TOLERANCE}"
    return (
        raw_totals.unionByName(warehouse, allowMissingColumns=True)
        .where("site_code IS NOT NULL")
        .groupBy(*REPORT_KEY)
        .agg(
            *(
                sum_for_system(system, phase)
                for system in RAW_SOURCES
                for phase in phases
            )
        )
        .where(f"khis_before IS NULL OR {has_changed}")
        .select(
            *REPORT_KEY,
            F.expr("if(khis_before IS NULL, 'added', 'restated') AS change_kind"),
            *(
                f"{system.lower()}_{phase}"
                for system in RAW_SOURCES
                for phase in phases
            ),
            *(
                F.when(F.isnotnull(f"khis_{phase}"), ratios[phase]).alias(
                    f"pct_{phase}"
                )
                for phase in phases
            ),
        )
    )
