"""Audit how well the lookup tables and indicator rules cover the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.values import parse_leading_number
from tritally.operators.master import ELEMENT_KEY
from tritally.operators.relations import join_null_safe, union_all
from tritally.operators.rule_table import (
    RULE_MATCH_KEY,
    union_source_facts,
    match_rules,
)
from tritally.session import checkpoint
from tritally.sources.metadata import (
    ENTRY_KEY,
    LIST_KEY,
    LOOKUPS,
    check_entries,
    complete_lists,
    list_calls,
    read_metadata,
    stored_entries,
)
from tritally.sources.responses import validate_responses
from tritally.sources.tables import DataDir, Tables

_CHANGE_TYPE_SQL = """
    CASE WHEN in_old IS NULL THEN 'added'
         WHEN in_new IS NULL THEN 'removed'
         WHEN old_code IS DISTINCT FROM new_code THEN 'recoded'
         WHEN old_name IS DISTINCT FROM new_name THEN 'renamed' END"""


def orphan_reference_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find orphaned foreign keys in the raw facts, including nulls, with the row count and total value of each."""
    tables = Tables(spark, data_dir)
    join_key = ["source_system", "field_name", "missing_id"]
    lookup_ids = union_all(
        tables[lookup.table]
        .selectExpr("source_system", f"'{lookup.id_column}'", lookup.id_column)
        .toDF(*join_key)
        for lookup in LOOKUPS
    )
    return (
        tables["data_values"]
        .withColumn("value", parse_leading_number("value_text"))
        .unpivot(
            ["source_system", "data_id", "value"],
            [lookup.id_column for lookup in LOOKUPS],
            *join_key[1:],
        )
        .groupBy(*join_key)
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("min(data_id) AS first_data_id"),
            F.expr("sum(value) AS total"),
        )
        # Use an outer join: an anti join would be pushed below the aggregate, where the hub org unit causes skew.
        .join(lookup_ids.withColumn("is_known", F.lit(True)), join_key, "left")
        .where("is_known IS NULL")
        .drop("is_known")
    )


def dimension_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the entries that the landed metadata would add, remove, recode or rename, with affected fact counts."""
    tables = Tables(spark, data_dir)
    responses = list_calls(tables["api_responses"])
    valid_entries = check_entries(checkpoint(read_metadata(responses))).where(
        "violations IS NULL"
    )

    def select_diff_columns(entries: DataFrame, side: str) -> DataFrame:
        aliased_columns = (
            f"entry_name AS {side}_name",
            f"unit_code AS {side}_code",
            f"true AS in_{side}",
        )
        return entries.selectExpr(*ENTRY_KEY, *aliased_columns)

    id_columns = [F.col(lookup.id_column).alias(lookup.kind) for lookup in LOOKUPS]
    fact_counts = (
        tables["data_values"]
        .unpivot("source_system", id_columns, "kind", "entry_id")
        .groupBy(*ENTRY_KEY)
        .count()
    )
    return (
        select_diff_columns(stored_entries(tables), "old")
        .join(select_diff_columns(valid_entries, "new"), ENTRY_KEY, "full")
        .withColumn("change_kind", F.expr(_CHANGE_TYPE_SQL))
        .where("change_kind IS NOT NULL")
        # Safe to broadcast: there are at most six lists (two systems, three lookup kinds).
        .join(
            F.broadcast(complete_lists(validate_responses(responses))), LIST_KEY, "semi"
        )
        .join(fact_counts, ENTRY_KEY, "left")
        .selectExpr(
            *ENTRY_KEY,
            "change_kind",
            "old_name",
            "new_name",
            "old_code",
            "new_code",
            "coalesce(count, 0) AS fact_rows",
        )
    )


def metadata_rejections(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return landed lookup entries that a refresh would reject, with the violations for data owners to fix."""
    entries = read_metadata(list_calls(Tables(spark, data_dir)["api_responses"]))
    rejected_entries = check_entries(checkpoint(entries)).where(
        "violations IS NOT NULL"
    )
    return rejected_entries.select(*entries.columns, "violations")


def rule_coverage_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each element, count the facts that match no rule in `indicator_rules` and those that match several."""
    tables = Tables(spark, data_dir)
    fact_counts = checkpoint(
        union_source_facts(tables)
        .groupBy(*RULE_MATCH_KEY)
        .agg(F.count("*").alias("facts"))
    )
    matches = checkpoint(match_rules(fact_counts, tables).drop("indicator_label"))
    coverage = (
        fact_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy(*RULE_MATCH_KEY, "facts")
        .agg(F.expr("count(rule_id) AS rules"))
        .groupBy(*ELEMENT_KEY)
        .agg(
            F.expr("sum(facts) AS fact_rows"),
            F.expr("sum(if(rules = 0, facts, 0)) AS unmatched_rows"),
            F.expr("sum(if(rules > 1, facts, 0)) AS overlapping_rows"),
        )
    )
    rule_counts = matches.groupBy(*ELEMENT_KEY).agg(
        F.expr("count(DISTINCT rule_id) AS rule_count")
    )
    return join_null_safe(coverage, rule_counts, ELEMENT_KEY, "left").fillna(
        0, ["rule_count"]
    )
