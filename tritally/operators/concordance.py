"""Comparison of totals across source systems, per indicator and site."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column, percent
from tritally.functions.periods import fiscal_quarter_code, month_number, quarter_number
from tritally.operators.indicators import Rules, select_site_values
from tritally.presets import (
    ALL_PERIOD_RULES,
    COMPARED_SOURCES,
    DATIM,
    HTS_TST_POS,
    KHIS,
    NDW,
    REPORT_RULES,
    SOURCES,
    SNAPSHOT_INDICATORS,
    TX_CURR,
    rules_of,
)
from tritally.sources.tables import Tables

REPORT_KEY = ["indicator", "site_code"]


def pivot_sources(
    values: DataFrame,
    key: Sequence[str],
    sources: Sequence[str] = SOURCES,
    **aggregates: Column,
) -> DataFrame:
    """Sum `value` into one lower-case column per source (null if absent), and compute `aggregates` over all sources.

    Rows without a site code cannot be matched across systems and are dropped. Conditional sums need one
    shuffle where `pivot` needs two.
    """
    sum_exprs = [
        F.expr(f"sum(if(source_system = '{name}', value, NULL)) AS {name.lower()}")
        for name in sources
    ]
    extra_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        values.where("site_code IS NOT NULL")
        .groupBy(*key)
        .agg(*sum_exprs, *extra_exprs)
    )


def percent_of_baseline(value: ColumnOrName, baseline: ColumnOrName = "khis") -> Column:
    """Return `value` as a percentage of `baseline`, as published: uncapped, unrounded, and 0 without a baseline."""
    return F.coalesce(percent(value, baseline), F.lit(0.0))


def is_discordant(value: ColumnOrName, baseline: ColumnOrName = "khis") -> Column:
    """Return whether `value` differs from `baseline` by more than 10%; null if either is missing."""
    return 10 * F.abs(as_column(value) - as_column(baseline)) > F.abs(baseline)


def compare_sites(values: DataFrame, **aggregates: Column) -> DataFrame:
    """Build the concordance report from values with `source_system`, `indicator` and `site_code` columns.

    Any extra `aggregates` are computed per indicator and site, and appended as the last columns.
    """
    sources = sorted(SOURCES)
    zero_filled = [
        f"coalesce({name}, 0D) AS {name}" for name in map(str.lower, sources)
    ]
    ratios = {
        f"concordance_khis_to_{name}": percent_of_baseline(name)
        for name in map(str.lower, COMPARED_SOURCES)
    }
    totals = pivot_sources(values, REPORT_KEY, sources, **aggregates).selectExpr(
        *REPORT_KEY, *zero_filled, *aggregates
    )
    return totals.withColumns(ratios).select(
        *REPORT_KEY, *map(str.lower, sources), *ratios, *aggregates
    )


def build_concordance_report(tables: Tables, rules: Rules = REPORT_RULES) -> DataFrame:
    """Build the concordance report directly from the raw and warehouse facts."""
    return compare_sites(select_site_values(tables, rules))


def _reporting_quarter() -> Column:
    """Return the calendar `quarter_number` that a fact counts towards, or null if there is none."""
    month = month_number("period_code")
    is_included = ~F.col("indicator").isin(*SNAPSHOT_INDICATORS) | (month % 3 == 2)
    is_quarterly = F.col("source_system") == DATIM
    return F.when(is_quarterly, quarter_number("period_code")).when(
        is_included, F.floor(month / 3)
    )


def quarterly_sums(tables: Tables, rules: Rules = ALL_PERIOD_RULES) -> DataFrame:
    """Return `khis`, `datim` and `ndw` totals per indicator, site and fiscal quarter; null where nothing was reported."""
    values = select_site_values(tables, rules, quarter=_reporting_quarter()).where(
        "quarter IS NOT NULL"
    )
    return pivot_sources(values, [*REPORT_KEY, "quarter"]).select(
        *REPORT_KEY,
        fiscal_quarter_code("quarter").alias("fiscal_quarter"),
        "khis",
        "datim",
        "ndw",
    )


def monthly_sums(
    tables: Tables, indicators: Collection[str] = (HTS_TST_POS, TX_CURR)
) -> DataFrame:
    """Return `khis` and `ndw` totals with a `discordant` flag, per indicator, site and valid month."""
    rules = [
        rule
        for rule in rules_of(ALL_PERIOD_RULES, KHIS, NDW)
        if rule.indicator in indicators
    ]
    values = select_site_values(tables, rules, period_code=F.col("period_code"))
    return (
        pivot_sources(values, [*REPORT_KEY, "period_code"], (KHIS, NDW))
        .withColumns(
            {"month": month_number("period_code"), "discordant": is_discordant("ndw")}
        )
        .where("month IS NOT NULL")
    )


def unpivot_against_khis(quarterly_totals: DataFrame) -> DataFrame:
    """Unpivot each row of `quarterly_sums` to one row per `compared` system, with its total in `other`."""
    compared_columns = [
        F.col(source.lower()).alias(source) for source in COMPARED_SOURCES
    ]
    return quarterly_totals.unpivot(
        [*REPORT_KEY, "fiscal_quarter", "khis"], compared_columns, "compared", "other"
    )
