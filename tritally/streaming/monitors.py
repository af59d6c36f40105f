"""Streaming monitors for the status of each load unit and the health of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tritally.operators.ledger import COMPLETED, FAILED
from tritally.operators.relations import broadcast_if_small, get_latest_rows
from tritally.schemas import ELEMENT_PERIOD_KEY
from tritally.sinks.store import Store
from tritally.sources.responses import validate_responses
from tritally.streaming.runner import read_stream, start_foreach_batch

_LAST_COMPLETED_ID = (
    f"max(if(load_status = '{COMPLETED}', attempt_id, NULL)) AS last_completed_id"
)


def _compact_attempts(attempts: DataFrame) -> DataFrame:
    """Return each load unit's latest attempt, last success and subsequent failures, deduplicated."""
    latest_ids = attempts.groupBy(*ELEMENT_PERIOD_KEY).agg(
        F.expr("max(attempt_id) AS latest_id"), F.expr(_LAST_COMPLETED_ID)
    )
    is_open_failure = f"load_status = '{FAILED}' AND (last_completed_id IS NULL OR attempt_id > last_completed_id)"
    joined = attempts.join(broadcast_if_small(latest_ids), list(ELEMENT_PERIOD_KEY))
    retained_attempts = joined.where(
        f"attempt_id IN (latest_id, last_completed_id) OR ({is_open_failure})"
    )
    return retained_attempts.select(*attempts.columns).distinct()


def start_ledger_status(
    ledger: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `ledger_status` with each load unit's latest status and failure count since its last success.

    A late-arriving success resolves only the failures that precede it, so a counter is not enough. Open
    failures are stored as individual rows, with no limit per unit.
    """
    state_table = store.table("open_attempts")
    status_table = store.table("ledger_status")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        attempts = (
            state_table.read().unionByName(batch_df)
            if state_table.exists()
            else batch_df
        )
        state_table.replace(_compact_attempts(attempts))
        open_failures = F.expr(f"count_if(load_status = '{FAILED}') AS open_failures")
        status_table.replace(
            get_latest_rows(
                state_table.read(),
                ELEMENT_PERIOD_KEY,
                "attempt_id",
                F.expr(_LAST_COMPLETED_ID),
                open_failures,
            )
        )

    unit_attempts = ledger.dropna(subset=list(ELEMENT_PERIOD_KEY)).select(
        *ELEMENT_PERIOD_KEY, "attempt_id", "load_status"
    )
    return start_foreach_batch(
        unit_attempts, process_batch, store, "ledger_status", interval
    )


def start_feed_health(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `feed_health` with call counts, failure counts and latency per system, feed and hourly window."""
    hourly_metrics = (
        validate_responses(responses)
        .groupBy("source_system", "feed", F.window("fetched_at", "1 hour"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(http_status IS DISTINCT FROM 200) AS failed_calls"),
            F.expr("count_if(http_status = 429) AS throttled"),
            F.expr("count_if(reason = 'malformed_body') AS bad_bodies"),
            F.expr("avg(elapsed_ms) AS mean_ms"),
            F.expr("max(elapsed_ms) AS max_ms"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "hour_start")
    )
    health_table = store.table("feed_health")
    return start_foreach_batch(
        hourly_metrics,
        lambda batch_df, _: health_table.replace(batch_df),
        store,
        "feed_health",
        interval,
        output_mode="complete",
    )


def stream_ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire load ledger and return each load unit's status."""
    store = Store.scratch(spark)
    start_ledger_status(
        read_stream(spark, data_dir, "load_ledger"), store
    ).awaitTermination()
    return store.table("ledger_status").read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return hourly health metrics for each feed."""
    store = Store.scratch(spark)
    start_feed_health(
        read_stream(spark, data_dir, "api_responses"), store
    ).awaitTermination()
    return store.table("feed_health").read()
