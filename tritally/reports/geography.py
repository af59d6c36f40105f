"""Geographic rollups at ward, sub-county, county and national level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.areas import roll_up_areas
from tritally.operators.concordance import build_concordance_report, percent_of_baseline
from tritally.operators.relations import get_latest_rows
from tritally.schemas import (
    AREA_COLUMNS,
    FACILITY_ELEMENT_PERIOD_KEY,
    ELEMENT_PERIOD_KEY,
)
from tritally.sources.tables import DataDir, Tables

_UNKNOWN_AREA = "Unknown"


def get_latest_site_areas(analytics_facts: DataFrame) -> DataFrame:
    """Return the administrative areas of each site code, taken from its most recently loaded analytics fact."""
    site_areas = (
        analytics_facts.groupBy(F.trim("site_code").alias("site_code"), *AREA_COLUMNS)
        .agg(F.max("fact_id").alias("fact_id"))
        .where("site_code != ''")
    )
    return get_latest_rows(site_areas, ["site_code"], "fact_id").drop("fact_id")


def concordance_area_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up the concordance report to every area level, recomputing the ratios from each area's totals."""
    tables = Tables(spark, data_dir)
    ward_totals = (
        build_concordance_report(tables)
        .join(get_latest_site_areas(tables["analytics_facts"]), "site_code", "left")
        .fillna(_UNKNOWN_AREA, list(AREA_COLUMNS))
        .groupBy("indicator", *AREA_COLUMNS)
        .agg(
            F.count("*").alias("sites"),
            *(F.sum(source).alias(source) for source in ("khis", "datim", "ndw")),
        )
    )
    ratios = {
        f"{source}_pct": percent_of_baseline(source) for source in ("datim", "ndw")
    }
    return roll_up_areas(ward_totals, ["indicator"]).withColumns(ratios)


def analytics_area_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up each analytics element per month to every area level, deduplicating to each facility's latest fact."""
    facts = Tables(spark, data_dir)["analytics_facts"].select(
        *FACILITY_ELEMENT_PERIOD_KEY, "fact_id", *AREA_COLUMNS, "reported"
    )
    ward_totals = (
        get_latest_rows(facts, FACILITY_ELEMENT_PERIOD_KEY, "fact_id")
        .groupBy(*ELEMENT_PERIOD_KEY, *AREA_COLUMNS)
        .agg(
            F.expr("count(*) AS facilities"),
            F.expr("count(reported) AS reporting"),
            F.expr("sum(reported) AS total"),
        )
    )
    return roll_up_areas(ward_totals, ELEMENT_PERIOD_KEY)
