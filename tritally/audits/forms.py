"""Internal consistency checks for KHIS forms. Errors here matter most because KHIS is the baseline for every ratio."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.values import parse_leading_number
from tritally.operators.master import ELEMENT_KEY, facts_of, labelled_elements
from tritally.operators.relations import get_latest_rows
from tritally.presets import FORM_CODES, HTS_TST_POS, KHIS, MAT_HAART
from tritally.schemas import FACT_KEY
from tritally.sources.tables import DataDir, Tables

_FORM_KEY = ["org_unit", "period_code"]
_TOLERANCE = 1e-6


class FormCheck(NamedTuple):
    """A rule that the sum of the `counted` lines equals the `control` sum, or does not exceed it if `only_a_part`."""

    name: str
    counted: tuple[str, ...]
    control: tuple[str, ...]
    only_a_part: bool = False


# The control codes are the monthly form's total lines and its two lines for people tested.
FORM_CHECKS = (
    FormCheck("positive_total", FORM_CODES[HTS_TST_POS], ("HV01-26",)),
    FormCheck("maternal_total", FORM_CODES[MAT_HAART], ("HV02-20",)),
    FormCheck(
        "positive_within_tested",
        FORM_CODES[HTS_TST_POS],
        ("HV01-01", "HV01-02"),
        only_a_part=True,
    ),
)


def _matches_form_codes(codes: Sequence[str]) -> Column:
    return F.lower("numerdom").isin([code.lower() for code in codes])


def _aggregate_check(check: FormCheck) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.sum(F.when(_matches_form_codes(check.counted), F.col("value"))).alias(
            "counted"
        ),
        F.sum(F.when(_matches_form_codes(check.control), F.col("value"))).alias(
            "control"
        ),
        F.lit(check.only_a_part).alias("only_a_part"),
    )


def find_failed_form_checks(
    tables: Tables, checks: Sequence[FormCheck] = FORM_CHECKS
) -> DataFrame:
    """Return each form's failed checks with both sums. A form is all facts for one org unit and period.

    Facts are deduplicated to the latest row per key. Zeros are rarely stored, so a sum with no values stays null
    but is treated as 0 in `difference`. Only form lines referenced by a check are shuffled.
    """
    referenced_codes = [
        code for check in checks for code in (*check.counted, *check.control)
    ]
    form_lines = (
        facts_of(tables["data_values"], KHIS)
        .dropna(subset=_FORM_KEY)
        .join(
            labelled_elements(tables).where(_matches_form_codes(referenced_codes)),
            ELEMENT_KEY,
        )
        .select(
            *FACT_KEY,
            "data_id",
            "numerdom",
            parse_leading_number("value_text").alias("value"),
        )
    )
    return (
        get_latest_rows(form_lines, FACT_KEY, "data_id")
        .groupBy(*_FORM_KEY)
        .agg(F.array(*map(_aggregate_check, checks)).alias("outcomes"))
        .select(*_FORM_KEY, F.inline("outcomes"))
        .withColumn("difference", F.expr("coalesce(counted, 0) - coalesce(control, 0)"))
        .where(F.expr("if(only_a_part, difference, abs(difference))") > _TOLERANCE)
        .drop("only_a_part")
    )


def form_consistency_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find KHIS forms where disaggregated values do not sum to the total line, or positives exceed tests."""
    return find_failed_form_checks(Tables(spark, data_dir))
