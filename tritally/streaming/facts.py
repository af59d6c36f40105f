"""Stream raw facts from API responses into a fact table, and from the fact table into the master tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tritally.jobs.data_values import last_fact_id, upsert_arrivals
from tritally.jobs.relabel import LABELS
from tritally.operators.master import facts_of, master_rows
from tritally.operators.numbering import number_rows
from tritally.operators.relations import union_all
from tritally.presets import RAW_SOURCES
from tritally.schemas import FACT_KEY, FACT_PAYLOAD
from tritally.session import materialize, run_concurrently
from tritally.sinks.store import Store
from tritally.sources.data_values import data_value_entries, flatten_data_values
from tritally.sources.responses import (
    ARRIVAL_ORDER,
    DATA_VALUES,
    ParsedCalls,
    filter_by_feed,
)
from tritally.sources.tables import Tables
from tritally.streaming.runner import (
    LAST_BATCH_KEY,
    MergeOnReadTable,
    append_idempotent,
    read_stream,
    start_foreach_batch,
)

_MERGED_BATCH_KEY = "absorbed_batch"
_MERGED_VERSION_KEY = "absorbed_version"


def streamed_values(store: Store) -> MergeOnReadTable:
    """Return the table that holds the latest streamed row for each key, along with its `batch_id`."""
    return MergeOnReadTable(
        store.table("streamed_values"),
        FACT_KEY,
        ARRIVAL_ORDER,
        buckets_for=store.buckets_for,
    )


def start_data_values_upsert(
    responses: DataFrame,
    store: Store,
    interval: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into `streamed_values`. Each batch parses bodies once and writes only its own rows.

    Each row records its source response, so an older response read out of order cannot overwrite a newer one.
    A batch is not complete until `after_batch` has also run.
    """
    facts = streamed_values(store)
    invalid_responses = store.table("unusable_responses/streamed_values")

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        parsed = ParsedCalls(calls, data_value_entries())
        incoming_rows = flatten_data_values(parsed.calls).select(
            *FACT_KEY, *FACT_PAYLOAD, *ARRIVAL_ORDER
        )
        run_concurrently(
            store.spark,
            lambda: facts.add(
                incoming_rows.withColumn("batch_id", F.lit(batch_id).cast("long")),
                batch_id,
            ),
            lambda: append_idempotent(
                invalid_responses, parsed.screened.where("reason IS NOT NULL"), batch_id
            ),
        )
        if after_batch:
            after_batch()

    return start_foreach_batch(
        filter_by_feed(responses, DATA_VALUES),
        process_batch,
        store,
        "streamed_values",
        interval,
    )


def merge_streamed_values(tables: Tables, store: Store) -> None:
    """Upsert rows streamed since the last merge into the raw fact table, which feeds the masters and reports."""
    streamed = streamed_values(store)
    facts = store.table("data_values")
    version = streamed.table.version()
    first_batch_id = facts.note(_MERGED_BATCH_KEY, -1) + 1
    last_batch_id = streamed.table.note(LAST_BATCH_KEY, -1, version)
    if first_batch_id > last_batch_id:
        return
    new_rows = streamed.table.read(since=facts.note(_MERGED_VERSION_KEY, 0)).where(
        F.col("batch_id") >= first_batch_id
    )
    latest_rows = streamed.read_for(new_rows, streamed.table.partitions_of(new_rows))
    updates = materialize(latest_rows.where(F.col("batch_id") >= first_batch_id))
    numbered_updates = number_rows(
        updates, ARRIVAL_ORDER, "data_id", last_fact_id(tables, facts)
    )
    upsert_arrivals(
        numbered_updates,
        tables,
        store,
        notes={_MERGED_BATCH_KEY: last_batch_id, _MERGED_VERSION_KEY: version},
    )


def start_master_append(
    facts: DataFrame,
    lookups: Tables,
    store: Store,
    source_system: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich one source system's incoming facts with labels and append them to its master table exactly once."""
    master = store.master(source_system).rebalancing()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            master,
            master_rows(batch_df, lookups, source_system),
            batch_id,
            store.buckets_for,
            {LABELS: None},
        )

    source_facts = facts_of(facts, source_system).select(
        "data_id", *FACT_KEY, "value_text"
    )
    return start_foreach_batch(
        source_facts, process_batch, store, f"{source_system.lower()}_master", interval
    )


def stream_data_values_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into an empty fact table and return the result."""
    store = Store.scratch(spark)
    start_data_values_upsert(
        read_stream(spark, data_dir, "api_responses"), store
    ).awaitTermination()
    return streamed_values(store).read().drop("batch_id")


def stream_master_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored facts into both master tables and return their union with a `source_system` column."""
    facts = read_stream(spark, data_dir, "data_values")
    store = Store.scratch(spark)
    queries = [
        start_master_append(facts, Tables(spark, data_dir), store, system)
        for system in RAW_SOURCES
    ]
    run_concurrently(spark, *(query.awaitTermination for query in queries))
    return union_all(
        store.master(system).read().select(F.lit(system).alias("source_system"), "*")
        for system in RAW_SOURCES
    )
