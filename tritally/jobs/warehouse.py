"""Rebuild the warehouse fact table from landed extract pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tritally.jobs.bookkeeping import record_failures, unanswered_requests
from tritally.session import run_concurrently
from tritally.sinks.store import Store
from tritally.sources.extracts import (
    ExtractScope,
    parse_extract_entries,
    flatten_extracts,
)
from tritally.sources.responses import (
    EXTRACT,
    PAGE_KEY,
    ParsedCalls,
    select_latest_valid_calls,
)
from tritally.sources.tables import Tables


def load_warehouse(
    tables: Tables, store: Store, scope: ExtractScope = ExtractScope()
) -> DataFrame:
    """Overwrite `ndw_facts` with the extracts in scope (all months by default) and read it back.

    The old table stays in place until the new one is complete. Pages without a valid response are recorded as failures
    and do not stop the load. If no page yields any facts and the existing table is non-empty, it is left unchanged and
    `ValueError` is raised. Ids are assigned in arrival order, so reruns are idempotent. Each row also records its source
    response and position.
    """
    parsed_calls = ParsedCalls(
        scope.calls_in(tables["api_responses"]), parse_extract_entries()
    )
    target = store.table("ndw_facts")

    def overwrite_facts() -> None:
        pages = parsed_calls.numbered(
            select_latest_valid_calls(parsed_calls.sized, PAGE_KEY)
        )
        if (
            pages.last == 0
            and not (
                target.read() if target.exists() else tables.or_empty("ndw_facts")
            ).isEmpty()
        ):
            failures_path = unanswered_requests(store, EXTRACT).path
            raise ValueError(
                f"No extract page in scope has any fact, so the stored ones are kept. See {failures_path}."
            )
        facts_df = flatten_extracts(pages.rows, "ids_before")
        target.replace(
            facts_df.selectExpr(
                "ids_before + entry_no AS ndw_id", "* EXCEPT (ids_before)"
            )
        )

    run_concurrently(
        store.spark,
        overwrite_facts,
        lambda: record_failures(parsed_calls.screened, store, EXTRACT, PAGE_KEY),
    )
    return target.read()


def ndw_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 2024 warehouse facts for the five indicators from the landed pages."""
    landing_tables = Tables(
        spark, api_responses=Tables(spark, data_dir)["api_responses"]
    )
    return load_warehouse(
        landing_tables, Store.scratch(spark), ExtractScope.of_year(2024)
    ).drop("ndw_id")
