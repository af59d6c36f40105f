"""Selection of the facts that match each indicator's rules, and their aggregation by site.

All rules are applied in one scan of each fact table. A fact that matches several rules produces one row
per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import all_of, any_of
from tritally.functions.labels import matches_pattern
from tritally.functions.values import parse_leading_number
from tritally.operators.master import (
    COMBO_KEY,
    ELEMENT_KEY,
    ORG_UNIT_KEY,
    labelled_combos,
    labelled_elements,
    labelled_org_units,
)
from tritally.operators.relations import union_all
from tritally.operators.rule_table import RuleTable
from tritally.presets import NDW, RAW_SOURCES, IndicatorRule, rules_of
from tritally.sources.tables import Tables

# A short rule list is inlined as expressions in the plan. A RuleTable is joined, so it cannot be applied to a stream.
Rules = Sequence[IndicatorRule] | RuleTable


def filter_rules_by_source(rules: Rules, *source_systems: str) -> Rules:
    """Return the rules for the given source systems."""
    return (
        rules.of_systems(*source_systems)
        if isinstance(rules, RuleTable)
        else rules_of(rules, *source_systems)
    )


def _is_one_of(column: str, *values: str) -> Column:
    return F.lower(column).isin([value.lower() for value in values])


def _in_scope(source_system: str, periods: Sequence[str] | None) -> Column:
    matches_source = F.col("source_system") == source_system
    return (
        matches_source
        if periods is None
        else matches_source & F.col("period_code").isin(list(periods))
    )


def _fact_conditions(rule: IndicatorRule) -> list[Column]:
    conditions = [_in_scope(rule.source_system, rule.periods)]
    if rule.element_like is not None:
        conditions.append(matches_pattern("data_element", F.lit(rule.element_like)))
    return conditions


def _element_conditions(rule: IndicatorRule) -> list[Column]:
    conditions = []
    if rule.form_codes is not None:
        conditions.append(_is_one_of("numerdom", *rule.form_codes))
    if rule.program_area is not None:
        conditions.append(_is_one_of("program_area", rule.program_area))
    if rule.program_like is not None:
        conditions.append(matches_pattern("program_area", F.lit(rule.program_like)))
    return conditions


def _combo_conditions(rule: IndicatorRule) -> list[Column]:
    return (
        [] if rule.hiv_status is None else [_is_one_of("hiv_status", rule.hiv_status)]
    )


def _explode_matching_rules(
    df: DataFrame, rules: Sequence[IndicatorRule], conditions: Sequence[list[Column]]
) -> DataFrame:
    """Return each row once per matching rule, tagged with that rule's `indicator`."""
    predicates = [all_of(rule_conditions) for rule_conditions in conditions]
    indicators = F.array(
        *(
            F.when(predicate, rule.indicator)
            for rule, predicate in zip(rules, predicates)
        )
    )
    return (
        df.where(any_of(predicates))
        .withColumn("indicator", F.explode(indicators.cast("array<string>")))
        .where("indicator IS NOT NULL")
    )


def select_labelled_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply the rules to rows that already have labels and `source_system`, such as those of a master table."""
    if isinstance(rules, RuleTable):
        return rules.select(df)
    conditions = [
        _fact_conditions(r) + _element_conditions(r) + _combo_conditions(r)
        for r in rules
    ]
    return _explode_matching_rules(df, rules, conditions)


def select_raw_facts(facts: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Apply the KHIS and DATIM rules to raw facts, which may be a stream.

    Label conditions are precomputed as boolean flags on the lookup tables rather than evaluated per fact.
    A lookup table that no rule references is not read.
    """
    rules = filter_rules_by_source(rules, *RAW_SOURCES)
    if isinstance(rules, RuleTable):
        labelled = facts.join(labelled_elements(tables), ELEMENT_KEY, "left")
        labelled = labelled.join(labelled_combos(tables), COMBO_KEY, "left")
        return rules.select(labelled).select(*facts.columns, "indicator")
    conditions = [_fact_conditions(rule) for rule in rules]
    # Filter on source system and period separately, before the joins, so the predicate is pushed down to the scan.
    scopes = dict.fromkeys((rule.source_system, rule.periods) for rule in rules)
    flagged = facts.where(any_of(_in_scope(*scope) for scope in scopes))
    for load_lookup, join_key, build_conditions in (
        (labelled_elements, ELEMENT_KEY, _element_conditions),
        (labelled_combos, COMBO_KEY, _combo_conditions),
    ):
        flags = []
        for rule_index, rule in enumerate(rules):
            if lookup_conditions := build_conditions(rule):
                flag_name = f"_{join_key[-1]}_fits_{rule_index}"
                flags.append(all_of(lookup_conditions).alias(flag_name))
                conditions[rule_index].append(F.col(flag_name))
        if flags:
            flagged = flagged.join(
                load_lookup(tables).select(*join_key, *flags), join_key, "left"
            )
    return _explode_matching_rules(flagged, rules, conditions).select(
        *facts.columns, "indicator"
    )


def warehouse_as_labelled(ndw_facts: DataFrame) -> DataFrame:
    """Add the columns that rules need to warehouse facts. `data_element` is the indicator name; labels are null."""
    null_labels = [
        f"CAST(NULL AS string) AS {label}"
        for label in ("numerdom", "program_area", "hiv_status")
    ]
    return ndw_facts.selectExpr(
        "*",
        f"'{NDW}' AS source_system",
        "indicator_name AS data_element",
        "CAST(reported AS double) AS value",
        *null_labels,
    )


def select_warehouse_facts(ndw_facts: DataFrame, rules: Rules) -> DataFrame:
    """Apply the NDW rules to warehouse facts, which may be a stream."""
    return select_labelled_rows(
        warehouse_as_labelled(ndw_facts), filter_rules_by_source(rules, NDW)
    )


def select_site_values(tables: Tables, rules: Rules, **grain: Column) -> DataFrame:
    """Return the values that match the rules, with their site, for further aggregation by the caller.

    The output has `source_system`, `indicator`, `site_code`, `site_name`, `value` and the `grain` columns, which
    are expressions over a fact's `source_system`, `indicator` and `period_code`. Raw facts are pre-aggregated per
    org unit before the join to the org units, so that join is small and has no hot key.
    """
    dimensions = ["source_system", "indicator", *grain]
    source_values = []
    if filter_rules_by_source(rules, *RAW_SOURCES):
        source_values.append(
            select_raw_facts(tables["data_values"], tables, rules)
            .withColumns(grain)
            .groupBy("org_unit", *dimensions)
            .agg(F.sum(parse_leading_number("value_text")).alias("value"))
            .join(labelled_org_units(tables), ORG_UNIT_KEY, "left")
            .selectExpr(*dimensions, "site_code", "unit_name AS site_name", "value")
        )
    if filter_rules_by_source(rules, NDW):
        source_values.append(
            select_warehouse_facts(tables["ndw_facts"], rules)
            .withColumns(grain)
            .selectExpr(*dimensions, "site_code", "facility_name AS site_name", "value")
        )
    if not source_values:
        raise ValueError("At least one rule for KHIS, DATIM or NDW is needed.")
    return union_all(source_values)


def indicator_totals(tables: Tables, rules: Rules) -> DataFrame:
    """Return each rule's `total` per site code, site name and period. Null codes and names form their own groups."""
    return (
        select_site_values(tables, rules, period_code=F.col("period_code"))
        .groupBy("source_system", "indicator", "site_code", "site_name", "period_code")
        .agg(F.sum("value").alias("total"))
    )
