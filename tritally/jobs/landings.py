"""Incrementally load daily landings into the facts, masters and value history, then log them.

Each run processes all pending landings in one pass, in date order, so each affected bucket is rewritten only once.
Unaffected buckets are never read, because the log totals come from stored per-bucket counts of the history.
The log is written last and all earlier steps are idempotent, so an interrupted run can simply be
restarted.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.jobs.bookkeeping import record_failures
from tritally.jobs.data_values import last_fact_id, upsert_arrivals, value_calls
from tritally.jobs.history import extend_history
from tritally.jobs.masters import sync_masters
from tritally.operators.relations import (
    group_wide_rows,
    find_duplicate_hashes,
    split_by_keys,
    union_all,
)
from tritally.operators.upsert import deliveries
from tritally.presets import FISCAL_QUARTERS
from tritally.schemas import FACT_KEY
from tritally.session import materialize
from tritally.sinks.folder import Folder
from tritally.sinks.store import Store
from tritally.sources.data_values import data_value_entries, number_data_values
from tritally.sources.responses import PAGE_KEY, ParsedCalls, landing_date
from tritally.sources.tables import Tables

_LOG_SCHEMA = """
    landing_date date, source_system string, period_code string, arrivals bigint, inserted bigint, changed bigint,
    unchanged bigint, facts_after bigint, versions_after bigint"""
_PERIOD_KEY = ("source_system", "period_code")
_LOG_KEY = ("landing_date", *_PERIOD_KEY)
_COUNT_COLUMNS = ("arrivals", "keys", "inserted", "changed", "versions")
_COUNTED_VERSION = "history_version"


def load_landings(
    tables: Tables,
    store: Store,
    through: date | None = None,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
    since: date | None = None,
) -> DataFrame:
    """Load landings not yet in `landing_log` and return the full log. This is a no-op if none are pending.

    Logged dates are never reprocessed, so use `through` (inclusive end date) to exclude a day that is still
    receiving data. The first run is seeded from `data_values` in `tables`. Log counts come from the history, so
    they exclude facts that other jobs load into the same store.

    A day that arrives after a later one was loaded would overwrite newer values, so the run fails before writing
    anything. Refetch those values and exclude the late-arriving day with `since` (inclusive start date).
    """
    log = store.table("landing_log")
    history = store.table("value_history")
    facts = store.table("data_values")
    log.create(store.spark.createDataFrame([], _LOG_SCHEMA).limit(0))
    calls, feed_name = value_calls(tables)
    logged_dates = _collect_landing_dates(log.read())
    is_pending = ~landing_date().isin(logged_dates) & (
        landing_date() <= F.lit(through or date.max)
    )
    if since:
        is_pending &= landing_date() >= F.lit(since)
    parsed = ParsedCalls(calls.where(is_pending), data_value_entries())
    dates = _collect_landing_dates(
        parsed.sized.where("entry_count > 0").withColumn("landing_date", landing_date())
    )
    _mark_days_started(dates, logged_dates, store)
    if dates or not parsed.screened.isEmpty():
        record_failures(parsed.screened, store, feed_name, PAGE_KEY)
    if not dates:
        return log.read()

    incoming = number_data_values(parsed, last_fact_id(tables, facts), by_landing=True)
    # The initial load seeds history and facts from the same rows, so they share duplicate key hashes and bucketing.
    is_initial_load = not history.exists() and not facts.exists()
    hashes = None
    if is_initial_load:
        hashes = materialize(
            find_duplicate_hashes(
                deliveries(tables.or_empty("data_values"), incoming.rows), FACT_KEY
            )
        )
    # Update the history first: it must be seeded from the stored facts before any upsert changes them.
    extend_history(incoming.rows, tables, store, order="data_id", hashes=hashes)
    upsert_arrivals(
        incoming,
        tables,
        store,
        hashes=hashes,
        buckets=history.buckets() if is_initial_load else None,
    )
    sync_masters(tables, store, fiscal_quarters)
    _, versions = split_by_keys(
        history.read(history.partitions_of(incoming.rows)), incoming.rows, FACT_KEY
    )
    log.append(
        _build_log_rows(
            incoming.rows,
            _detect_value_changes(versions, dates),
            _with_landing_date(_refresh_history_counts(store), dates),
        )
    )
    return log.read()


def _mark_days_started(
    dates: list[date], logged_dates: list[date], store: Store
) -> None:
    """Reject late-arriving dates and write start markers, since an interrupted run may load dates without logging them."""
    markers = Folder(store.spark, f"{store.root}/runs")
    started_dates = {
        *logged_dates,
        *(date.fromisoformat(name[:10]) for name in markers.names_in("landings")),
    }
    new_dates = sorted(set(dates) - started_dates)
    if late_dates := [
        str(day) for day in new_dates if day < max(started_dates, default=day)
    ]:
        raise ValueError(
            f"The landings of {', '.join(late_dates)} turned up after that of {max(started_dates)} was loaded."
        )
    for day in new_dates:
        markers.create_text(f"landings/{day}", "")


def _collect_landing_dates(df: DataFrame) -> list[date]:
    """Collect the distinct landing dates. With at most one row per day, the result is small at any data volume."""
    return [row.landing_date for row in df.select("landing_date").distinct().collect()]


def _refresh_history_counts(store: Store) -> DataFrame:
    """Update and return daily counts of new keys and versions per history bucket, recounting only changed buckets."""
    history = store.table("value_history")
    counts = store.table("value_history_counts")
    changed_partitions = history.partitions_changed_since(
        counts.note(_COUNTED_VERSION, 0)
    )
    updated_counts = (
        history.read(changed_partitions)
        .groupBy(
            history.partition_of_row().alias("bucket"),
            *_PERIOD_KEY,
            landing_date("known_from").alias("opened_on"),
        )
        .agg(
            F.expr("count_if(version_no = 1) AS inserted"),
            F.expr("count(*) AS versions"),
        )
    )
    unchanged_counts = (
        [counts.read().where(~F.col("bucket").isin(changed_partitions))]
        if counts.exists()
        else []
    )
    counts.replace(
        union_all([*unchanged_counts, updated_counts]),
        {_COUNTED_VERSION: history.version()},
    )
    return counts.read()


def _with_landing_date(df: DataFrame, dates: list[date]) -> DataFrame:
    """Add `landing_date`, set to `opened_on` when that is in `dates` and null otherwise.

    Rows opened after the last date, which an interrupted run may already have written, are filtered out.
    """
    opened_on = F.col("opened_on")
    filtered = df.where(opened_on.isNull() | (opened_on <= F.lit(max(dates))))
    return filtered.withColumn("landing_date", F.when(opened_on.isin(dates), opened_on))


def _detect_value_changes(versions: DataFrame, dates: list[date]) -> DataFrame:
    """Flag whether a key's end-of-day value `changed` on each of `dates` that added a version for it.

    Keys with a single version have never changed and are excluded.
    """
    revised = versions.where("version_no > 1 OR NOT is_current")
    dated = _with_landing_date(
        revised.withColumn("opened_on", landing_date("known_from")), dates
    )
    last_value = F.expr("max_by(struct(value_text), version_no) AS after")
    daily_values = group_wide_rows(dated, [*FACT_KEY, "landing_date"], last_value)
    previous_value = F.lag("after").over(
        Window.partitionBy(*FACT_KEY).orderBy("landing_date")
    )
    return daily_values.withColumn("before", previous_value).selectExpr(
        *_LOG_KEY, "bigint(before != after) AS changed"
    )


def _build_log_rows(
    incoming: DataFrame, changes: DataFrame, history_counts: DataFrame
) -> DataFrame:
    """Build log rows for the incoming dates from the value `changes` and the counts of new keys and versions."""
    incoming_counts = incoming.groupBy(
        *FACT_KEY, landing_date().alias("landing_date")
    ).agg(F.expr("count(*) AS arrivals"))
    cumulative_window = Window.partitionBy(*_PERIOD_KEY).orderBy("landing_date")
    return (
        incoming_counts.selectExpr(*_LOG_KEY, "arrivals", "1L AS keys")
        .unionByName(changes, allowMissingColumns=True)
        .unionByName(
            history_counts.select(*_LOG_KEY, "inserted", "versions"),
            allowMissingColumns=True,
        )
        .groupBy(*_LOG_KEY)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
        )
        .select(
            *_LOG_KEY,
            "arrivals",
            "inserted",
            "changed",
            F.expr("keys - inserted - changed AS unchanged"),
            F.sum("inserted").over(cumulative_window).alias("facts_after"),
            F.sum("versions").over(cumulative_window).alias("versions_after"),
        )
        .where("arrivals > 0")
    )


def scheduled_landing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landings and return the log of daily changes per source system and period."""
    return load_landings(Tables(spark, data_dir), Store.scratch(spark))
