"""Column expressions for period codes: months (`yyyyMM`) and calendar quarters (`yyyyQn`).

Stored codes may be malformed, so parsing expressions return null for invalid codes. Date arithmetic uses
consecutive integers (`month_number`, `quarter_number`), which makes it independent of time zones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column
from tritally.presets import FISCAL_QUARTERS, NO_FISCAL_QUARTER

_MONTH_PATTERN = r"\A\d{4}(?:0[1-9]|1[0-2])\z"
_QUARTER_PATTERN = r"\A\d{4}Q[1-4]\z"

# The fiscal year starts in October, one quarter before the calendar year.
_FISCAL_OFFSET_MONTHS = 3


def _substring_as_int(period: ColumnOrName, start: int, length: int) -> Column:
    return F.substring(period, start, length).cast("int")


def is_month(period: ColumnOrName) -> Column:
    """Return whether the period code is a valid month."""
    return as_column(period).rlike(_MONTH_PATTERN)


def is_quarter(period: ColumnOrName) -> Column:
    """Return whether the period code is a valid calendar quarter."""
    return as_column(period).rlike(_QUARTER_PATTERN)


def month_number(period: ColumnOrName) -> Column:
    """Convert a valid month code to the number of months since January of year 0."""
    return F.when(
        is_month(period),
        _substring_as_int(period, 1, 4) * 12 + _substring_as_int(period, 5, 2) - 1,
    )


def parse_month_number(period: str) -> int:
    """Convert a Python `yyyyMM` string to its `month_number`."""
    return int(period[:4]) * 12 + int(period[4:]) - 1


def month_code(month_index: ColumnOrName) -> Column:
    """Format a `month_number` as `yyyyMM`."""
    month_index = as_column(month_index)
    return F.lpad(
        (F.floor(month_index / 12) * 100 + month_index % 12 + 1).cast("string"), 6, "0"
    )


def month_code_of_date(date_col: ColumnOrName) -> Column:
    """Format a date as `yyyyMM`."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def quarter_number(period: ColumnOrName) -> Column:
    """Convert a valid calendar quarter code to the number of quarters since the start of year 0."""
    return F.when(
        is_quarter(period),
        _substring_as_int(period, 1, 4) * 4 + _substring_as_int(period, 6, 1) - 1,
    )


def period_end_month_number(period: ColumnOrName) -> Column:
    """Return the `month_number` in which a valid month or quarter ends."""
    return F.coalesce(month_number(period), quarter_number(period) * 3 + 2)


def period_end(period: ColumnOrName) -> Column:
    """Return the last day of a valid month or quarter."""
    month_index = period_end_month_number(period)
    return F.last_day(
        F.make_date(
            F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
        )
    )


def fiscal_year(month_index: ColumnOrName) -> Column:
    """Return the fiscal year of a `month_number`, identified by the calendar year in which it ends."""
    return F.floor((as_column(month_index) + _FISCAL_OFFSET_MONTHS) / 12).cast("int")


def fiscal_quarter_code(quarter_index: ColumnOrName) -> Column:
    """Convert a calendar `quarter_number` in any year to its fiscal `yyyyQn` code."""
    fiscal_index = as_column(quarter_index) + _FISCAL_OFFSET_MONTHS // 3
    return F.concat(
        F.floor(fiscal_index / 4).cast("string"),
        F.lit("Q"),
        (fiscal_index % 4 + 1).cast("string"),
    )


def lookup_fiscal_quarter(
    period: ColumnOrName, quarter_mapping: Mapping[str, str] = FISCAL_QUARTERS
) -> Column:
    """Look up the period's fiscal quarter in `quarter_mapping`, defaulting to `'N/A'`."""
    period = as_column(period)
    cases = [
        F.when(period == calendar_code, fiscal_code)
        for calendar_code, fiscal_code in quarter_mapping.items()
    ]
    return F.coalesce(*cases, F.lit(NO_FISCAL_QUARTER))
