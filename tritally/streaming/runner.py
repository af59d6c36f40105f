"""Read landed files as a stream and run a micro-batch handler with checkpointing.

No job sets a watermark, because corrections arrive months late and must never be dropped. Ordering comes from
IDs in the data, never from file read order. After a crash Spark replays the unfinished batch, so every handler
must be idempotent: it either skips an already committed batch or produces the same table again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tritally.operators.relations import get_latest_rows, split_by_keys
from tritally.schemas import SCHEMAS
from tritally.session import passing_scratch
from tritally.sinks.buckets import BucketSpec
from tritally.sinks.folder import Folder
from tritally.sinks.store import Store
from tritally.sinks.table import CommitMetadata, Table

LAST_BATCH_KEY = "last_batch"

BucketStrategy = Callable[[DataFrame], BucketSpec]


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream `<folder>/<table_name>.parquet` (a directory or a single file) with its declared schema."""
    landing_dir = Folder(spark, folder)
    if not landing_dir.has(f"{table_name}.parquet"):
        raise FileNotFoundError(f"No {table_name}.parquet in {folder}.")
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # Spark accepts a single file as a streaming source only if the path is a glob pattern.
    return reader.parquet(landing_dir.for_reading("") + f"{{{table_name}.parquet}}")


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query checkpointed at `progress/<name>`. Without an `interval`, stop after available files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(store.spark):
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/progress/{name}").start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this is the table's last committed batch. A batch's ID is committed atomically with its rows."""
    return batch_id == table.note(LAST_BATCH_KEY)


def append_idempotent(
    table: Table,
    df: DataFrame,
    batch_id: int,
    bucket_strategy: BucketStrategy | None = None,
    metadata: CommitMetadata | None = None,
) -> None:
    """Append a batch unless it is already committed. The first batch determines the table's bucketing, if any."""
    metadata = {**(metadata or {}), LAST_BATCH_KEY: batch_id}
    if bucket_strategy and not table.exists():
        table.replace(df, metadata, bucket_strategy(df))
    elif not is_batch_committed(table, batch_id):
        table.append(df, metadata)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of the latest row per key, ranked by `order`, with write cost proportional to batch size.

    Batches are appended, then deduplicated on read. A partition is compacted once it accumulates more than
    `most_pieces` writes.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]
    most_pieces: int = 32
    buckets_for: BucketStrategy | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed, then compact partitions as needed."""
        append_idempotent(self.table, self._latest(df), batch_id, self.buckets_for)
        if partitions_to_compact := [
            name
            for name, count in self.table.pieces().items()
            if count > self.most_pieces
        ]:
            self.table.replace_partitions(
                self._latest(self.table.read(partitions_to_compact)),
                partitions_to_compact,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Single-write partitions need no shuffle."""
        write_counts = self.table.pieces()
        fragmented = [name for name, count in write_counts.items() if count > 1]
        return self.table.read(write_counts.keys() - fragmented).unionByName(
            self._latest(self.table.read(fragmented))
        )

    def read_for(self, keys: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Return the latest rows for `keys`, and possibly a few other keys. Single-write partitions need no shuffle."""

        def read_matching_rows(partition_names: Collection[str]) -> DataFrame:
            return split_by_keys(self.table.read(partition_names), keys, self.key)[1]

        write_counts = self.table.pieces()
        fragmented = {name for name in partitions if write_counts.get(name, 0) > 1}
        return read_matching_rows(set(partitions) - fragmented).unionByName(
            self._latest(read_matching_rows(fragmented))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, F.struct(*self.order)).select(*df.columns)
