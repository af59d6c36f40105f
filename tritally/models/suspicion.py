"""Anomaly scoring of facility reports for possible fabrication or data entry errors.

A report is what one org unit and team submitted to one source system for one period. Each signal below has a
strength from 0 to 1. There are no labels, so strengths are calibrated against the same system's reports: the
smaller the fraction with a signal at least as strong, the higher the surprisal. A pattern common to all
reports, such as a nightly bulk import, contributes nothing. The score is the sum of the surprisals, as in
Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions" (2022).

Reports with a missing or invalid period are also scored: that is a signal itself, and period-based signals are 0.

A high score is a reason to check the paper register, not evidence of a problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import (
    period_end_month_number,
    fiscal_quarter_code,
    is_quarter,
    period_end,
)
from tritally.functions.values import parse_leading_number, value_class
from tritally.operators.concordance import quarterly_sums
from tritally.operators.master import ORG_UNIT_KEY, labelled_org_units
from tritally.operators.relations import (
    broadcast_if_small,
    join_null_safe,
    join_salting_hot_keys,
)
from tritally.presets import DATIM, KHIS
from tritally.session import checkpoint, materialize, run_concurrently
from tritally.sources.tables import DataDir, Tables

_REPORTER_KEY = [*ORG_UNIT_KEY, "attribute_combo"]
_PERIOD_KEY = ["source_system", "period_code"]

ANOMALY_SIGNALS = {
    # Digit heaping: more than the expected one in five of the larger values are multiples of five.
    "round_numbers": "(round_values - large_values / 5) / sqrt(0.16 * greatest(large_values, 1)) / 10",
    # Different elements and age groups all have about the same count.
    "uniform_values": "if(entries >= 5 AND mean_value >= 5, 1 - value_spread / mean_value, 0)",
    "unreadable_values": "odd_texts / (entries + 4)",
    "invalid_period": "if(month IS NULL, 1, 0)",
    # The entries are identical to the previous period's.
    "copied": "if(repeats_previous, entries / 20, 0)",
    "entered_early": "-delay_days / 30",
    "entered_late": "(delay_days - 45) / 180",
    "entered_at_night": "night_entries / entries",
    # Less than five seconds of typing per entry.
    "rushed": "if(timed_entries >= 5, 1 - typing_seconds / timed_entries / 5, 0)",
    # The total's deviation from the reporter's median differs from that of its peers in the same period.
    "volume_jump": "abs(shift - peer_shift) / 3",
    # No other source system has similar totals for this site and quarter.
    "uncorroborated": "source_gap",
}

# Signal strengths are binned to bound the size of the surprisal lookup table.
_NUM_BINS = 50


def _summarise_reports(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row of signal inputs per report. Every aggregate has a fixed size."""
    reporter_window = Window.partitionBy(*_REPORTER_KEY)
    ordered_window = reporter_window.orderBy(is_quarter("period_code"), "month")
    period_months = F.when(is_quarter("period_code"), 3).otherwise(1)
    previous_if_copied = F.when(
        F.isnotnull("month"),
        F.struct("fingerprint", (F.col("month") - period_months).alias("month")),
    )
    # Cap extreme values, such as 1e999, so that the sums do not overflow.
    capped_value = "if(value IS NULL, NULL, least(abs(value), 1e9))"
    aggregates = {
        "entries": "count(*)",
        "volume": f"ln(10 + coalesce(sum({capped_value}), 0))",
        "mean_value": f"avg({capped_value})",
        "value_spread": f"stddev_pop({capped_value})",
        "large_values": "count_if(value >= 10)",
        "round_values": "count_if(value >= 10 AND value % 5 = 0)",
        "odd_texts": "count_if(value_class != 'plain')",
        "night_entries": "count_if(hour(created) NOT BETWEEN 5 AND 21)",
        "timed_entries": "count(created)",
        "begun_on": "CAST(min(created) AS date)",
        "typing_seconds": "CAST(max(created) - min(created) AS bigint)",
        "fingerprint": "sum(hash(data_element, category_combo, value_text))",
    }
    return (
        facts.where("org_unit IS NOT NULL")
        .withColumns(
            {
                "value": parse_leading_number("value_text"),
                "value_class": value_class("value_text"),
            }
        )
        .groupBy(*_REPORTER_KEY, "period_code")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
        .withColumn("month", period_end_month_number("period_code"))
        .withColumns(
            {
                "delay_days": F.datediff("begun_on", period_end("period_code")),
                "fiscal_quarter": fiscal_quarter_code(F.expr("month DIV 3")),
                "repeats_previous": F.lag(F.struct("fingerprint", "month")).over(
                    ordered_window
                )
                == previous_if_copied,
                "shift": F.col("volume") - F.median("volume").over(reporter_window),
            }
        )
    )


def _org_units_with_source_gaps(tables: Tables) -> DataFrame:
    """Return org units with `source_gaps`: their site's mean relative distance to the nearest other system, by quarter."""

    def min_distance_sql(source: str, *other_sources: str) -> str:
        distances = (
            f"abs({source} - {other}) / (abs({source}) + abs({other}) + 20)"
            for other in other_sources
        )
        return f"least({', '.join(distances)})"

    stack_args = f"'{KHIS}', {min_distance_sql('khis', 'datim', 'ndw')}, '{DATIM}', {min_distance_sql('datim', 'khis', 'ndw')}"
    gaps = (
        quarterly_sums(tables)
        .selectExpr(
            "site_code",
            "fiscal_quarter",
            f"stack(2, {stack_args}) AS (source_system, gap)",
        )
        .groupBy("source_system", "site_code", "fiscal_quarter")
        .agg(F.avg("gap").alias("gap"))
        .groupBy("source_system", "site_code")
        .agg(
            F.expr(
                "map_from_entries(collect_list((fiscal_quarter, gap))) AS source_gaps"
            )
        )
    )
    return join_salting_hot_keys(
        labelled_org_units(tables), gaps, ["source_system", "site_code"], "org_unit"
    )


def _compute_surprisal_maps(reports: DataFrame) -> DataFrame:
    """Build a map per source system from each observed signal and bin to its negative log tail probability."""
    signal_window = Window.partitionBy("source_system", "sign")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("step")))
    return (
        reports.selectExpr("source_system", "posexplode(steps) AS (sign, step)")
        .groupBy("source_system", "sign", "step")
        .count()
        .withColumn("surprise", F.log(F.sum("count").over(signal_window) / tail_count))
        .groupBy("source_system")
        .agg(
            F.expr(
                f"map_from_entries(collect_list((sign * {_NUM_BINS + 1} + step, surprise))) AS learnt"
            )
        )
    )


def score_reports(tables: Tables) -> DataFrame:
    """Return each report's anomaly `score`, its surprisal per signal, and the top contributor as `main_sign`."""
    summaries, org_units = run_concurrently(
        tables.spark,
        lambda: checkpoint(_summarise_reports(tables["data_values"])),
        lambda: materialize(_org_units_with_source_gaps(tables)),
    )
    peer_shifts = summaries.groupBy(*_PERIOD_KEY).agg(
        F.expr("avg(greatest(least(shift, 1), -1)) AS peer_shift")
    )
    bin_exprs = (
        f"CAST({_NUM_BINS} * greatest(least(coalesce({expr}, 0), 1), 0) AS int)"
        for expr in ANOMALY_SIGNALS.values()
    )
    report_columns = [*_REPORTER_KEY, "period_code", "site_code", "entries"]
    with_peer_shifts = join_null_safe(
        summaries, broadcast_if_small(peer_shifts), _PERIOD_KEY
    )
    reports = checkpoint(
        join_salting_hot_keys(
            with_peer_shifts, org_units, ORG_UNIT_KEY, "attribute_combo, period_code"
        )
        .withColumn("source_gap", F.try_element_at("source_gaps", "fiscal_quarter"))
        .selectExpr(*report_columns, f"array({', '.join(bin_exprs)}) AS steps")
    )
    surprisal_exprs = [
        f"learnt[{i * (_NUM_BINS + 1)} + steps[{i}]] AS {signal}"
        for i, signal in enumerate(ANOMALY_SIGNALS)
    ]
    when_clauses = " ".join(
        f"WHEN {signal} THEN '{signal}'" for signal in ANOMALY_SIGNALS
    )
    return (
        reports.join(
            broadcast_if_small(_compute_surprisal_maps(reports)), "source_system"
        )
        .selectExpr(*report_columns, *surprisal_exprs)
        .selectExpr(
            *report_columns,
            f"{' + '.join(ANOMALY_SIGNALS)} AS score",
            f"CASE greatest({', '.join(ANOMALY_SIGNALS)}) WHEN 0 THEN NULL {when_clauses} END AS main_sign",
            *ANOMALY_SIGNALS,
        )
    )


def suspicious_report_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score every KHIS and DATIM report for possible fabrication or data entry errors."""
    return score_reports(Tables(spark, data_dir))
