"""Backfill data values over long date ranges from slow source systems, logging every API call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.jobs.bookkeeping import unanswered_requests
from tritally.jobs.fetch import fetch_feeds
from tritally.plans.requests import period_bounds
from tritally.session import materialize, run_concurrently
from tritally.sinks.store import Store
from tritally.sources.fetch import CallPolicy, Transport, call_outcome
from tritally.sources.responses import (
    DATA_VALUES,
    PAGE_KEY,
    filter_by_feed,
    get_failed_requests,
)

_RANGE_COLUMNS = (
    *PAGE_KEY,
    "source_system",
    "subject",
    "area_unit",
    "start_date",
    "end_date",
)


def backfill_data_values(
    requests_df: DataFrame,
    store: Store,
    transport: Transport,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Execute the data value requests from `plan_requests`, and return all `api_responses` rows for that feed.

    A date range that times out is split in half and retried, down to single periods, so each value is ingested once.
    `call_log` gets one row per call, including retries, with its range and `outcome`. Failed ranges do not abort the
    job: they are recorded in `unanswered_requests/backfill`, and a rerun requests only those ranges.
    """
    fetch_feeds(filter_by_feed(requests_df, DATA_VALUES), store, transport, policy)
    responses_df = filter_by_feed(store.table("api_responses").read(), DATA_VALUES)
    outcomes_df = materialize(
        responses_df.withColumn("outcome", call_outcome()).drop("body")
    )
    with_reason_df = outcomes_df.withColumn(
        "reason", F.nullif("outcome", F.lit("ok"))
    ).drop("calls")
    run_concurrently(
        store.spark,
        lambda: store.table("call_log").replace(_build_call_log(outcomes_df)),
        lambda: unanswered_requests(store, "backfill").replace(
            get_failed_requests(with_reason_df, PAGE_KEY)
        ),
    )
    return responses_df


def _build_call_log(outcomes_df: DataFrame) -> DataFrame:
    explode_statuses_expr = "posexplode(array_append(retried_statuses, http_status)) AS (earlier_calls, status)"
    return (
        outcomes_df.selectExpr("*", explode_statuses_expr)
        .withColumns(period_bounds())
        .selectExpr(
            "response_id",
            "earlier_calls + 1 AS call_no",
            *_RANGE_COLUMNS,
            *period_bounds(),
            "status AS http_status",
            "if(earlier_calls + 1 < calls, 'retried', outcome) AS outcome",
        )
    )
