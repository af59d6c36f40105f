"""Bookkeeping shared by all loaders: failed API calls, quarantined rows and the last assigned ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tritally.operators.constraints import ViolationCounter, check_constraints
from tritally.operators.numbering import NumberedRows, get_max_id
from tritally.session import materialize, run_concurrently
from tritally.sinks.store import Store
from tritally.sinks.table import Table
from tritally.sources.responses import REQUEST_KEY, get_failed_requests

LAST_ID = "last_id"
# Table metadata key under which a load stores its `ViolationCounter` counts.
ROW_COUNTS = "row_counts"


def unusable_responses(store: Store, feed: str) -> Table:
    """Return the table of a feed's unusable responses, each with a failure `reason`."""
    return store.table(f"unusable_responses/{feed}")


def unanswered_requests(store: Store, feed: str) -> Table:
    """Return the table of a feed's requests or pages that need to be retried."""
    return store.table(f"unanswered_requests/{feed}")


def write_unusable_responses(checked_df: DataFrame, store: Store, feed: str) -> None:
    """Overwrite `unusable_responses` with the responses that failed validation."""
    unusable_responses(store, feed).replace(checked_df.where("reason IS NOT NULL"))


def record_failures(
    checked_df: DataFrame, store: Store, feed: str, key: Sequence[str] = REQUEST_KEY
) -> None:
    """Overwrite `unusable_responses` and `unanswered_requests`. Evaluates `checked_df` twice."""
    run_concurrently(
        store.spark,
        lambda: write_unusable_responses(checked_df, store, feed),
        lambda: unanswered_requests(store, feed).replace(
            get_failed_requests(checked_df, key)
        ),
    )


def quarantine_invalid_rows(
    df: DataFrame, violation_conditions: Mapping[str, Column], store: Store, name: str
) -> DataFrame:
    """Quarantine rows that violate a constraint and return the valid rows, evaluating `df` only once.

    Invalid rows overwrite `quarantine/<name>`, with a `violations` column and `ROW_COUNTS` metadata. That table is
    not created until a row is rejected.
    """
    counter = ViolationCounter(violation_conditions)
    quarantine_table = store.table(f"quarantine/{name}")
    checked_df = materialize(counter.watch(check_constraints(df, violation_conditions)))
    if counter.counts()["refused"] or quarantine_table.exists():
        quarantine_table.replace(
            checked_df.where("violations IS NOT NULL"), {ROW_COUNTS: counter.counts()}
        )
    return checked_df.where("violations IS NULL").drop("violations")


def last_id(table: Table, id_column: str) -> int:
    """Return the highest ID ever assigned in the table, scanning it only if the ID is missing from its metadata."""
    recorded_id = table.note(LAST_ID)
    if recorded_id is not None:
        return recorded_id
    return get_max_id(table.read(), id_column) if table.exists() else 0


def append_and_record_last_id(table: Table, numbered_rows: NumberedRows) -> None:
    """Append rows whose IDs continue from the table's `last_id`, and record the new high-water mark."""
    table.append(numbered_rows.rows, {LAST_ID: numbered_rows.last})
