"""Table-driven matching for any number of indicator rules.

Whether a fact matches a rule depends only on its source system, element, combo and period. Rules are therefore
matched against the distinct combinations of those four (match keys), whose count does not grow with the number
of sites. Form codes are matched to elements with an equi-join, and each pattern is evaluated once per element.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import all_of
from tritally.functions.labels import matches_pattern
from tritally.functions.values import parse_leading_number
from tritally.operators.master import (
    COMBO_KEY,
    ELEMENT_KEY,
    labelled_combos,
    labelled_elements,
)
from tritally.operators.relations import broadcast_if_small, join_null_safe
from tritally.presets import (
    DATIM,
    KHIS,
    NDW,
    RAW_SOURCES,
    SNAPSHOT_INDICATORS,
    IndicatorRule,
    restrict_rules_to_quarter,
)
from tritally.session import checkpoint
from tritally.sources.tables import Tables

RULE_MATCH_KEY = ("source_system", "data_element", "category_combo", "period_code")

# The columns of a labelled row that rule conditions can reference.
_ELEMENT_LABELS = (*ELEMENT_KEY, "numerdom", "program_area")
_CONDITION_COLUMNS = (*_ELEMENT_LABELS, "hiv_status", "period_code")


@dataclass(frozen=True)
class RuleTable:
    """Any number of rules in the `indicator_rules` schema, used to define a report or an export.

    The rows are never collected to the driver. `digest` is a content hash, so aggregates based on them can be cached.
    """

    rows: DataFrame = field(repr=False)
    digest: str

    @classmethod
    def of(cls, rules: DataFrame) -> RuleTable:
        """Snapshot the rules and compute their digest."""
        rules = checkpoint(rules)
        return cls(
            rules,
            str(
                rules.selectExpr(
                    "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38)))"
                ).first()[0]
            ),
        )

    def of_systems(self, *source_systems: str) -> RuleTable:
        """Filter the rules to the given source systems."""
        return RuleTable(
            self.rows.where(F.col("source_system").isin(*source_systems)), self.digest
        )

    def for_quarter(self, year: int, quarter: int) -> RuleTable:
        """Return the same rules with the periods that `restrict_rules_to_quarter` would assign."""
        templates = (
            IndicatorRule(DATIM, ""),
            IndicatorRule(KHIS, SNAPSHOT_INDICATORS[0]),
            IndicatorRule(KHIS, ""),
        )
        quarterly, snapshot, flow = (
            F.lit(list(rule.periods))
            for rule in restrict_rules_to_quarter(year, quarter, templates)
        )
        is_snapshot = F.col("indicator_label").isin(*SNAPSHOT_INDICATORS)
        periods = (
            F.when(F.col("source_system") == DATIM, quarterly)
            .when(is_snapshot, snapshot)
            .otherwise(flow)
        )
        return RuleTable(
            self.rows.withColumn("periods", periods),
            f"{self.digest} in {year}Q{quarter}",
        )

    def select(self, labelled: DataFrame) -> DataFrame:
        """Return each labelled row once per matching rule, with that rule's `indicator`. Scans `labelled` twice."""
        match_keys = checkpoint(labelled.select(*_CONDITION_COLUMNS).distinct())
        candidates = _match_element_rules(
            match_keys.select(*_ELEMENT_LABELS).distinct(), self.rows
        )
        matches = _filter_candidate_rules(match_keys, candidates).selectExpr(
            *_CONDITION_COLUMNS, "indicator_label AS indicator"
        )
        return join_null_safe(labelled, broadcast_if_small(matches), _CONDITION_COLUMNS)


def filter_raw_sources(df: DataFrame) -> DataFrame:
    """Filter a table to its KHIS and DATIM rows."""
    return df.where(F.col("source_system").isin(*RAW_SOURCES))


def union_source_facts(tables: Tables) -> DataFrame:
    """Return every fact's `RULE_MATCH_KEY` and `value`, with `org_unit` if raw and `warehouse_site` otherwise."""
    raw_facts = filter_raw_sources(tables["data_values"]).select(
        *RULE_MATCH_KEY, "org_unit", parse_leading_number("value_text").alias("value")
    )
    warehouse_facts = tables["ndw_facts"].selectExpr(
        f"'{NDW}' AS source_system",
        "indicator_name AS data_element",
        "period_code",
        "site_code AS warehouse_site",
        "CAST(reported AS double) AS value",
    )
    return raw_facts.unionByName(warehouse_facts, allowMissingColumns=True)


def _all_conditions_hold(predicates: dict[str, Column]) -> Column:
    """Combine predicates, keyed by condition column, with AND. A predicate is ignored where that column is null."""
    return all_of(
        F.isnull(condition_col) | predicate
        for condition_col, predicate in predicates.items()
    )


def _match_element_rules(elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each labelled element to the rules whose form codes and patterns it matches.

    Rules are exploded to one row per form code, or a null code if they have no list. Each element joins on both
    its own code and null.
    """
    normalized_codes = (
        "array_distinct(array_compact(transform(form_codes, code -> lower(code))))"
    )
    rules = rules.selectExpr(
        "*", f"explode(coalesce({normalized_codes}, array(NULL))) AS code"
    )
    element_codes = elements.withColumn(
        "code", F.expr("explode(array_distinct(array(NULL, lower(numerdom))))")
    )
    predicates = {
        "element_like": matches_pattern("data_element", F.col("element_like")),
        "program_like": matches_pattern("program_area", F.col("program_like")),
    }
    matched = join_null_safe(element_codes, rules, ["source_system", "code"]).where(
        _all_conditions_hold(predicates)
    )
    return matched.selectExpr(
        *ELEMENT_KEY,
        "rule_id",
        "indicator_label",
        "periods",
        "hiv_status AS rule_status",
    )


def _filter_candidate_rules(match_keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join `match_keys` (which must have `hiv_status`) to their element's rules, filtering on period and status."""
    predicates = {
        "periods": F.expr(
            "exists(periods, period -> lower(period) = lower(period_code))"
        ),
        "rule_status": F.expr("lower(hiv_status) = lower(rule_status)"),
    }
    return join_null_safe(match_keys, candidates, ELEMENT_KEY).where(
        _all_conditions_hold(predicates)
    )


def match_rules(match_keys: DataFrame, tables: Tables) -> DataFrame:
    """Return each match key with the `rule_id` and label of every rule it matches. Scans `match_keys` twice."""
    elements = match_keys.select(*ELEMENT_KEY).distinct()
    elements = elements.join(
        filter_raw_sources(labelled_elements(tables)), ELEMENT_KEY, "left"
    )
    labelled = match_keys.join(
        filter_raw_sources(labelled_combos(tables)), COMBO_KEY, "left"
    )
    matched = _filter_candidate_rules(
        labelled, _match_element_rules(elements, tables["indicator_rules"])
    )
    return matched.select(*match_keys.columns, "rule_id", "indicator_label")


def build_rule_lookup(tables: Tables) -> DataFrame:
    """Run `match_rules` on the distinct match keys of all facts, adding a broadcast hint if the result is small."""
    match_keys = checkpoint(
        union_source_facts(tables).select(*RULE_MATCH_KEY).distinct()
    )
    return broadcast_if_small(match_rules(match_keys, tables))
