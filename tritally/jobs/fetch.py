"""Fetch planned API requests and write the responses to the landing table for downstream loaders."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Collection
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.jobs.bookkeeping import LAST_ID, last_id
from tritally.operators.numbering import get_max_id, number_rows
from tritally.operators.relations import split_by_keys, union_all
from tritally.plans.requests import (
    EXTRACT_PATH,
    REQUEST_COLUMNS,
    FeedSettings,
    build_analytics_requests,
    build_extract_requests,
    bisect_date_ranges,
    period_count,
    build_raw_feed_requests,
    request_path,
)
from tritally.presets import KHIS
from tritally.session import checkpoint, materialize
from tritally.sinks.store import Store
from tritally.sinks.table import Table
from tritally.sources.extracts import page_entry_count
from tritally.sources.fetch import (
    SPLITTABLE_COLUMN,
    CallPolicy,
    Transport,
    fetch_responses,
)
from tritally.sources.responses import (
    ANALYTICS,
    DATA_VALUES,
    EXTRACT,
    RANGE_SPLIT_REASON,
    METADATA,
    PAGE_KEY,
    is_valid_response,
    filter_by_feed,
)
from tritally.sources.tables import Tables
from tritally.sources.transport import Endpoint, EnvironmentCredentials, HttpTransport

FEEDS = (DATA_VALUES, METADATA, ANALYTICS, EXTRACT)

# A request is identified by its source system and path, regardless of which runs need it.
_REQUEST_KEY = ["source_system", "request_path"]
_DUPLICATE_PAGE_ERROR = "repeats the page before"


def fetch_and_land_responses(
    pages: DataFrame,
    landing_table: Table,
    transport: Transport,
    policy: CallPolicy = CallPolicy(),
    validate: Callable[[DataFrame], DataFrame] = lambda answers: answers,
) -> DataFrame:
    """Fetch each page, append its final response to `landing_table` with a new `response_id`, and return the new rows.

    The fetching task applies `validate` and writes the responses directly. A retried task fetches its pages
    again, but only one attempt's files are committed, so each page is written exactly once.
    """
    start_version = landing_table.version()
    numbered = number_rows(
        pages, PAGE_KEY, "response_id", last_id(landing_table, "response_id")
    )
    batch_size = policy.concurrent_calls * policy.pages_per_task
    # Always run at least one batch so the table is created even when there are no pages.
    for start_id in range(numbered.after + 1, numbered.last + 1, batch_size) or [
        numbered.after + 1
    ]:
        batch = numbered.rows.where(
            F.col("response_id").between(start_id, start_id + batch_size - 1)
        )
        landing_table.append(
            validate(fetch_responses(batch, transport, policy)),
            {LAST_ID: numbered.last},
        )
    return landing_table.read(since=start_version)


def plan_requests(
    runs: DataFrame,
    tables: Tables,
    feeds: Collection[str] = FEEDS,
    settings: FeedSettings = FeedSettings(),
) -> DataFrame:
    """Return the distinct requests for the given feeds, each with a count of the `runs` that need it."""
    run_requests = build_raw_feed_requests(runs, settings).unionByName(
        build_extract_requests(runs, settings)
    )
    plans = [run_requests.groupBy(*REQUEST_COLUMNS).agg(F.count("*").alias("runs"))]
    if ANALYTICS in feeds:
        plans.append(build_analytics_requests(runs, tables, settings))
    return union_all(plans).where(F.col("feed").isin(list(feeds)))


def _assign_request_ids(requests: DataFrame, landing_table: Table) -> DataFrame:
    """Assign request IDs, reusing those of previously landed requests so that a refetch counts as a retry."""
    if "request_id" in requests.columns:
        return checkpoint(requests)
    if not landing_table.exists():
        return number_rows(checkpoint(requests), REQUEST_COLUMNS, "request_id").rows
    existing_ids = (
        landing_table.read()
        .where("page_no = 1")
        .select("request_id", *_REQUEST_KEY)
        .distinct()
    )
    joined = checkpoint(requests.join(existing_ids, _REQUEST_KEY, "left"))
    new_requests = joined.where("request_id IS NULL").drop("request_id")
    numbered = number_rows(
        new_requests,
        REQUEST_COLUMNS,
        "request_id",
        get_max_id(existing_ids, "request_id"),
    )
    return numbered.rows.unionByName(joined.where("request_id IS NOT NULL"))


def _page_digest() -> Column:
    """Hash an extract page's entries, ignoring other body fields such as the page number."""
    return F.sha1(F.get_json_object("body", "$.extract"))


def _reject_duplicate_pages(answers: DataFrame) -> DataFrame:
    """Mark duplicates of the previous page as failed, so pagination ends even if the server ignores the page number."""
    flagged = answers.withColumn(
        "repeats",
        F.isnotnull("previous_page") & (F.col("previous_page") == _page_digest()),
    )
    overrides = {
        "body": "if(repeats, NULL, body)",
        "error_text": f"if(repeats, '{_DUPLICATE_PAGE_ERROR}', error_text)",
    }
    return flagged.withColumns(
        {name: F.expr(expr) for name, expr in overrides.items()}
    ).drop("repeats")


def _join_request_columns(pages: DataFrame, first_pages: DataFrame) -> DataFrame:
    """Join follow-up pages to their request's other columns, prefiltering the requests to minimize the shuffle."""
    _, matched_requests = split_by_keys(first_pages, pages, ["request_id"])
    return matched_requests.drop(*pages.drop("request_id").columns).join(
        pages, "request_id"
    )


def _plan_next_pages(responses: DataFrame, first_pages: DataFrame) -> DataFrame:
    """Plan follow-ups for `first_pages`: the page after each full extract page and both halves of each split range."""
    ranges_to_split = responses.where(F.col("error_text") == RANGE_SPLIT_REASON).select(
        *PAGE_KEY, "start_date", "end_date"
    )
    split_ranges = bisect_date_ranges(
        _join_request_columns(ranges_to_split, first_pages)
    )
    next_pages = materialize(
        filter_by_feed(responses, EXTRACT)
        .where(page_entry_count() >= F.col("page_size"))
        .select(
            "request_id",
            F.expr("page_no + 1 AS page_no"),
            _page_digest().alias("previous_page"),
        )
    )
    pages = _join_request_columns(next_pages, first_pages)
    return (
        pages.withColumn("request_path", request_path(EXTRACT_PATH))
        .unionByName(split_ranges)
        .select(*first_pages.columns)
    )


def fetch_feeds(
    requests: DataFrame,
    store: Store,
    transport: Transport,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Fetch the requests from `plan_requests` into the store's `api_responses` and return the appended rows.

    All first pages are fetched together. Each extract is then paginated, with no page limit, until a page is
    not full, fails or duplicates the previous one. Data value date ranges that time out are bisected repeatedly
    until they succeed or cover a single period.

    Pages that already have a valid response in the store, or whose range was split, are skipped. A rerun therefore
    resumes an interrupted run and retries failures; fetching updated data requires a new store. Any `request_id`
    supplied in the input is preserved.
    """
    landing_table = store.table("api_responses")
    start_version = landing_table.version()
    pages = first_pages = _assign_request_ids(requests, landing_table).withColumn(
        "previous_page", F.lit(None).cast("string")
    )
    is_splittable = (F.col("feed") == DATA_VALUES) & (period_count() > 1)
    if landing_table.exists():
        existing_responses = landing_table.read()
        planned_pages = first_pages.unionByName(
            _plan_next_pages(existing_responses, first_pages)
        )
        completed_pages = existing_responses.where(
            is_valid_response() | (F.col("error_text") == RANGE_SPLIT_REASON)
        )
        pages = checkpoint(
            planned_pages.join(completed_pages, list(PAGE_KEY), "anti").select(
                *first_pages.columns
            )
        )
    while True:
        pages = pages.withColumn(SPLITTABLE_COLUMN, is_splittable)
        pages = checkpoint(
            _plan_next_pages(
                fetch_and_land_responses(
                    pages, landing_table, transport, policy, _reject_duplicate_pages
                ),
                first_pages,
            )
        )
        if pages.isEmpty():
            return landing_table.read(since=start_version)


def read_feed_settings(path: str | Path) -> tuple[FeedSettings, HttpTransport]:
    """Read feed settings from a TOML file and build an HTTP transport for its endpoints."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    endpoints = {
        name: Endpoint(
            **endpoint
            | {"credentials": EnvironmentCredentials(*endpoint["credentials"])}
        )
        for name, endpoint in settings.pop("endpoints").items()
    }
    settings.setdefault("analytics_by_area", KHIS in settings.get("root_units", {}))
    return FeedSettings(**settings), HttpTransport(endpoints)
