"""Breakdowns derived from DATIM labels: testing modality, age and sex, numerator and denominator.

Each report pre-aggregates by org unit before joining site codes, so a large outreach hub cannot skew that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.columns import percent
from tritally.functions.values import parse_leading_number
from tritally.operators.indicators import select_raw_facts
from tritally.operators.master import (
    COMBO_KEY,
    ELEMENT_KEY,
    ORG_UNIT_KEY,
    facts_of,
    labelled_combos,
    labelled_elements,
    labelled_org_units,
)
from tritally.operators.relations import broadcast_if_small
from tritally.presets import ALL_PERIOD_RULES, DATIM, rules_of
from tritally.sources.tables import DataDir, Tables

_RATE_FINDING_SQL = """
    CASE WHEN coalesce(denominator, 0) <= 0 THEN 'no_denominator'
         WHEN numerator IS NULL THEN 'no_numerator'
         WHEN numerator > denominator THEN 'over_100'
         ELSE 'ok' END"""


def _get_datim_values(tables: Tables) -> DataFrame:
    return facts_of(tables["data_values"], DATIM).withColumn(
        "value", parse_leading_number("value_text")
    )


def testing_yield_by_modality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute tests, positives, positivity and share of the period's positives for each testing modality."""
    tables = Tables(spark, data_dir)
    modalities = labelled_elements(tables).where(
        "modality IS NOT NULL AND lower(trim(program_area)) = 'hts_tst'"
    )
    result_combos = (
        labelled_combos(tables)
        .withColumn("result", F.lower(F.trim("hiv_status")))
        .where("result IN ('positive', 'negative')")
    )
    by_modality = (
        _get_datim_values(tables)
        .join(modalities, ELEMENT_KEY)
        .join(result_combos, COMBO_KEY)
        .groupBy(*ORG_UNIT_KEY, "period_code", "modality")
        .agg(
            F.expr("sum(value) AS tested"),
            F.expr("sum(if(result = 'positive', value, 0)) AS positive"),
        )
        .join(labelled_org_units(tables), ORG_UNIT_KEY, "left")
        .groupBy("period_code", "modality")
        .agg(
            F.expr("coalesce(sum(tested), 0) AS tested"),
            F.expr("coalesce(sum(positive), 0) AS positive"),
            F.expr("count(DISTINCT site_code) AS sites"),
        )
    )
    period_positives = F.sum("positive").over(Window.partitionBy("period_code"))
    return by_modality.select(
        "period_code",
        "modality",
        "tested",
        "positive",
        percent("positive", "tested").alias("yield_pct"),
        percent("positive", period_positives).alias("positive_share_pct"),
        "sites",
    )


def age_sex_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each DATIM indicator per period by age group and sex, by each dimension alone, and overall."""
    tables = Tables(spark, data_dir)
    base_cols = ["indicator", "period_code"]
    grouping_sets = [
        [*base_cols, *dimensions]
        for dimensions in (("age_group", "sex"), ("age_group",), ("sex",), ())
    ]
    return (
        select_raw_facts(
            _get_datim_values(tables), tables, rules_of(ALL_PERIOD_RULES, DATIM)
        )
        .join(labelled_combos(tables), COMBO_KEY, "left")
        .groupBy(
            *ORG_UNIT_KEY,
            *base_cols,
            F.trim("age_group").alias("age_group"),
            F.trim("sex").alias("sex"),
        )
        .agg(F.sum("value").alias("value"))
        .join(labelled_org_units(tables), ORG_UNIT_KEY, "left")
        .groupingSets(grouping_sets, *base_cols, "age_group", "sex")
        .agg(
            F.expr("grouping(age_group) = 1 AS all_ages"),
            F.expr("grouping(sex) = 1 AS all_sexes"),
            F.expr("sum(value) AS total"),
            F.expr("count(DISTINCT site_code) AS sites"),
        )
        .select(
            *base_cols, "all_ages", "all_sexes", "age_group", "sex", "total", "sites"
        )
    )


def numerator_denominator_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute numerator/denominator rates per site and period, for programme areas that report any denominator."""
    tables = Tables(spark, data_dir)
    rate_elements = (
        labelled_elements(tables)
        .where("numerdom IN ('N', 'D')")
        .select(*ELEMENT_KEY, "numerdom", F.trim("program_area").alias("program_area"))
    )
    facts = _get_datim_values(tables).join(rate_elements, ELEMENT_KEY)
    programs_with_denominators = (
        facts.where("numerdom = 'D'").select("program_area").distinct()
    )
    return (
        facts.join(
            broadcast_if_small(programs_with_denominators), "program_area", "semi"
        )
        .groupBy(*ORG_UNIT_KEY, "program_area", "period_code")
        .agg(
            F.expr("sum(if(numerdom = 'N', value, NULL)) AS numerator"),
            F.expr("sum(if(numerdom = 'D', value, NULL)) AS denominator"),
        )
        .join(labelled_org_units(tables), ORG_UNIT_KEY)
        .where("site_code IS NOT NULL AND period_code IS NOT NULL")
        .groupBy("program_area", "site_code", "period_code")
        .agg(
            F.expr("sum(numerator) AS numerator"),
            F.expr("sum(denominator) AS denominator"),
        )
        .withColumn(
            "rate_pct",
            F.when(F.col("denominator") > 0, percent("numerator", "denominator")),
        )
        .withColumn("finding", F.expr(_RATE_FINDING_SQL))
    )
