"""Track the history that upserts overwrite: every version of each raw fact, with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.relations import split_by_keys, union_all
from tritally.operators.upsert import arriving_deliveries, deliveries
from tritally.operators.versions import build_version_history
from tritally.schemas import FACT_KEY
from tritally.session import materialize
from tritally.sinks.store import Store
from tritally.sinks.table import Table
from tritally.sources.data_values import read_data_values
from tritally.sources.tables import Tables

# IDs restart in each landing folder, so the response key also includes the fetch timestamp.
_RESPONSE_KEY = ["response_id", "fetched_at"]
# Metadata key for the last history table version that ingested responses. Later versions only reorganize rows.
EXTENDED_VERSION = "extended_version"


def _versions_to_deliveries(versions: DataFrame) -> DataFrame:
    order_exprs = ("false AS is_arrival", "version_no AS sequence_no", "0 AS entry_no")
    return versions.selectExpr(
        *FACT_KEY,
        *order_exprs,
        "value_text",
        "known_from AS fetched_at",
        "deliveries AS copies",
    )


def extended_version(history: Table) -> int:
    """Return the `EXTENDED_VERSION` metadata value, defaulting to the current table version."""
    return history.note(EXTENDED_VERSION, history.version())


def _claim_new_arrivals(incoming: DataFrame, store: Store, history: Table) -> DataFrame:
    """Return incoming rows not yet in the history, and record their responses against its next version.

    These records take effect only once that version is committed, so an interrupted run needs no cleanup.
    """
    response_log = store.table("value_history_responses")
    committed = []
    if response_log.exists():
        committed = [
            response_log.read().where(
                F.col("history_version") <= extended_version(history)
            )
        ]
        incoming = incoming.join(committed[0], _RESPONSE_KEY, "anti")
    incoming = materialize(incoming)
    pending = (
        incoming.select(*_RESPONSE_KEY)
        .distinct()
        .withColumn("history_version", F.lit(history.version() + 1))
    )
    response_log.replace(union_all([*committed, pending]))
    return incoming


def write_value_history(tables: Tables, store: Store) -> DataFrame:
    """Merge unprocessed responses into `value_history` and return the updated table.

    A new history is seeded from the stored facts, so run this before the responses are first loaded. Only the
    affected buckets are rewritten.
    """
    return extend_history(read_data_values(tables["api_responses"]), tables, store)


def extend_history(
    incoming: DataFrame,
    tables: Tables,
    store: Store,
    order: str = "response_id",
    hashes: DataFrame | None = None,
) -> DataFrame:
    """Like `write_value_history`, but for already flattened facts, applied by `order` and then entry position.

    For the initial build, `hashes` can supply precomputed duplicate key hashes across stored and incoming facts.
    """
    history = store.table("value_history")
    incoming = _claim_new_arrivals(incoming, store, history)
    metadata = {EXTENDED_VERSION: history.version() + 1}
    if history.exists():
        affected_partitions = history.partitions_of(incoming)
        unaffected, affected = split_by_keys(
            history.read(affected_partitions), incoming, FACT_KEY
        )
        existing_rows = _versions_to_deliveries(affected)
        new_rows = arriving_deliveries(incoming, order)
        combined = existing_rows.union(
            new_rows.withColumn("copies", F.lit(1)).select(*existing_rows.columns)
        )
        history.replace_partitions(
            unaffected.unionByName(build_version_history(combined)),
            affected_partitions,
            metadata,
        )
    else:
        combined = deliveries(
            tables.or_empty("data_values"), incoming, order
        ).withColumn("copies", F.lit(1))
        history.replace(
            build_version_history(combined, hashes=hashes),
            metadata,
            store.buckets_for(combined),
        )
    return history.read()


def value_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table and return every version of each stored or landed data value."""
    return write_value_history(Tables(spark, data_dir), Store.scratch(spark))
