"""Validate stored tables against relational constraints: not null, length, allowed values and unique keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.constraints import any_null, any_exceeds_length, not_in_allowed
from tritally.operators.ledger import COMPLETED, FAILED
from tritally.operators.relations import split_duplicate_candidates, union_all
from tritally.schemas import (
    FACILITY_ELEMENT_PERIOD_KEY,
    FACT_KEY,
    FACT_LENGTH_LIMITS,
    SHORT_FACT_KEY,
    ELEMENT_PERIOD_KEY,
)
from tritally.sources.analytics import LENGTH_LIMITS, REQUIRED_COLUMNS
from tritally.sources.tables import DataDir, Tables

# Maximum string column lengths in characters. `comment_text` is limited in bytes instead.
_LENGTH_LIMITS = {
    "data_values": FACT_LENGTH_LIMITS,
    "analytics_facts": LENGTH_LIMITS,
    "ndw_facts": {
        "period_code": 6,
        "report_month": 2,
        "report_year": 4,
        **dict.fromkeys(
            (
                "site_code",
                "facility_name",
                "county_name",
                "program_name",
                "indicator_name",
            ),
            255,
        ),
    },
    "load_ledger": {"data_element": 50, "period_code": 6},
}
_MAX_COMMENT_BYTES = 65_535


def _count_violations(
    df: DataFrame, id_column: str, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    flags = [condition.alias(name) for name, condition in violation_conditions.items()]
    return (
        df.unpivot(id_column, flags, "violation", "is_broken")
        .where("is_broken")
        .groupBy("violation")
        .agg(F.count("*").alias("refused_rows"), F.max(id_column).alias("latest_id"))
    )


def _count_duplicate_keys(
    df: DataFrame, id_column: str, key: Sequence[str]
) -> DataFrame:
    _, candidates = split_duplicate_candidates(df, key)
    return (
        candidates.groupBy(*key)
        .agg(F.expr("count(*) - 1 AS surplus"), F.max(id_column).alias("latest_id"))
        .where("surplus > 0")
        .groupBy(F.lit("repeated_key").alias("violation"))
        .agg(
            F.sum("surplus").alias("refused_rows"),
            F.max("latest_id").alias("latest_id"),
        )
    )


def stored_constraint_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the count and latest ID of violating rows for each table and violated constraint."""
    tables = Tables(spark, data_dir)
    invalid_status = not_in_allowed("load_status", (COMPLETED, FAILED))
    too_long = {
        table_name: any_exceeds_length(limits)
        for table_name, limits in _LENGTH_LIMITS.items()
    }
    comment_too_long = F.octet_length("comment_text") > _MAX_COMMENT_BYTES
    violation_conditions = {
        "data_values": {
            "missing": any_null(*SHORT_FACT_KEY),
            "length": too_long["data_values"] | comment_too_long,
        },
        "analytics_facts": {
            "missing": any_null(*REQUIRED_COLUMNS),
            "length": too_long["analytics_facts"],
        },
        "ndw_facts": {"length": too_long["ndw_facts"]},
        "load_ledger": {
            "missing": any_null(*ELEMENT_PERIOD_KEY),
            "length": too_long["load_ledger"],
            "unknown_status": invalid_status,
        },
    }
    unique_keys = {
        "data_values": FACT_KEY,
        "analytics_facts": FACILITY_ELEMENT_PERIOD_KEY,
    }

    def audit_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        violations = _count_violations(
            df, df.columns[0], violation_conditions[table_name]
        )
        if table_name in unique_keys:
            violations = violations.unionByName(
                _count_duplicate_keys(df, df.columns[0], unique_keys[table_name])
            )
        return violations.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(map(audit_table, violation_conditions))
