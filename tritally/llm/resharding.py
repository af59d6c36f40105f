"""Reshard a Parquet dataset with minimal data movement.

A shard is a list of files. A minimum-cost flow determines how many bytes move between each pair of shards. Each
shard retains its leading bytes and transfers blocks from its tail. A file contained in one block only needs a manifest
update; a file that crosses a block boundary is rewritten with a plain scan, without shuffling rows.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.llm.flow import Transfer, plan_transfers
from tritally.llm.frames import row_as_struct
from tritally.operators.numbering import with_offsets
from tritally.operators.relations import broadcast_if_small
from tritally.session import materialize
from tritally.sinks.folder import Folder, escape_glob_path

MANIFEST_FILE = "shards.json"
_ROWS_PER_BLOCK = 256


class ShardFile(NamedTuple):
    """One file of a shard. `size` is the sum of its row sizes."""

    shard: int
    path: str
    rows: int
    size: int


class _FileSplit(NamedTuple):
    """The byte range `[start, end)` of a file and its target shard."""

    path: str
    start: int
    end: int
    shard: int


@dataclass(frozen=True)
class ShardedTable:
    """A manifest of the files in each shard, in read order."""

    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(
        cls, df: DataFrame, row_size: Column, most_shards: int
    ) -> ShardedTable:
        """Assign the files of a plain Parquet table round-robin to at most `most_shards` shards."""
        files = _collect_file_stats(_with_file_position(df), row_size)
        return cls(
            df.schema,
            sorted(
                ShardFile(index % most_shards, *file)
                for index, file in enumerate(files)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardedTable:
        """Load a table from the manifest that `reshard` wrote to `folder`."""
        manifest = json.loads(Folder(spark, folder).read_text(MANIFEST_FILE))
        return cls(
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*file) for file in manifest["files"]],
        )

    @property
    def sizes(self) -> dict[int, int]:
        """The size of each non-empty shard."""
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each record as a `row` struct with its `shard` and `slot`, a contiguous 0-based index in the shard."""
        file_offsets, row_counts = [], Counter()
        for file in self.files:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = _create_local_df(
            spark, file_offsets, "path string, shard int, first_slot long"
        )
        rows = _scan_files(spark, self.schema, [file.path for file in self.files])
        joined = rows.join(broadcast_if_small(offsets_df), "path")
        return joined.selectExpr("row", "shard", "first_slot + position AS slot")


def equal_capacities(total_bytes: int, num_shards: int) -> dict[int, int]:
    """Return capacities for shards 0 to `num_shards - 1` that sum to `total_bytes` and differ by at most one byte."""
    return {shard: (total_bytes + shard) // num_shards for shard in range(num_shards)}


def reshard(
    spark: SparkSession,
    table: ShardedTable,
    capacities: Mapping[int, int],
    row_size: Column,
    output: str,
    sites: Mapping[int, str] | None = None,
) -> ShardedTable:
    """Rebalance a table to new capacities, writing the rewritten files and then the manifest to a new folder `output`.

    `row_size` computes each row's size in bytes from the `row` struct and must match the expression used to measure
    the table; nulls and values below 1 count as 1. Rows are never split: each goes to the block holding its middle
    byte, so block boundaries are off by at most half a row, and a row larger than a capacity can leave other shards
    empty. Rows are identified by file and position, so nulls, duplicates and arbitrary column names are preserved.
    An empty table stays empty. Existing files are never modified or deleted.
    """
    splits = defaultdict(list)
    for split in _split_files(
        table.files, plan_transfers(table.sizes, capacities, sites)
    ):
        splits[split.path].append(split)
    reused = [
        file._replace(shard=splits[file.path][0].shard)
        for file in table.files
        if len(splits[file.path]) == 1
    ]
    to_rewrite = [
        split
        for file_splits in splits.values()
        if len(file_splits) > 1
        for split in file_splits
    ]
    files = sorted(
        reused
        + (
            _rewrite_splits(spark, table.schema, to_rewrite, row_size, f"{output}/rows")
            if to_rewrite
            else []
        )
    )
    Folder(spark, output).create_text(
        MANIFEST_FILE, json.dumps({"schema": table.schema.jsonValue(), "files": files})
    )
    return ShardedTable(table.schema, files)


def _split_files(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> Iterator[_FileSplit]:
    """Treat each shard's files as one byte range and split them at the retained and outgoing block boundaries."""
    files_by_shard = defaultdict(list)
    outgoing = defaultdict(list)
    for file in files:
        files_by_shard[file.shard].append(file)
    for transfer in transfers:
        outgoing[transfer.old_shard].append(transfer)
    for shard, shard_files in files_by_shard.items():
        retained_bytes = sum(file.size for file in shard_files) - sum(
            transfer.size for transfer in outgoing[shard]
        )
        blocks = [Transfer(shard, shard, retained_bytes), *outgoing[shard]]
        for file, file_start in zip(
            shard_files, accumulate((file.size for file in shard_files), initial=0)
        ):
            for block, block_end in zip(
                blocks, accumulate(block.size for block in blocks)
            ):
                start = max(block_end - block.size - file_start, 0)
                end = min(block_end - file_start, file.size)
                if start < end:
                    yield _FileSplit(file.path, start, end, block.new_shard)


def _rewrite_splits(
    spark: SparkSession,
    schema: StructType,
    splits: Sequence[_FileSplit],
    row_size: Column,
    folder: str,
) -> list[ShardFile]:
    """Compute each split's row range from row sizes alone, then write those rows partitioned by target shard.

    There are at most two splits per transfer regardless of table size, so they are safe to broadcast.
    """
    rows = _scan_files(spark, schema, sorted({split.path for split in splits}))
    sizes = materialize(
        rows.select("path", "position", _clamp_to_positive(row_size).alias("size"))
    )
    offsets = with_offsets(
        sizes,
        "path",
        F.expr(f"position div {_ROWS_PER_BLOCK}"),
        ["position"],
        "size",
        "offset",
    )
    splits_df = _create_local_df(
        spark, splits, "path string, start long, end long, shard int"
    )
    matched = offsets.join(F.broadcast(splits_df), "path").where(
        "offset + size div 2 BETWEEN start AND end - 1"
    )
    ranges = matched.groupBy("path", "shard").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )

    shard_column = "shard"
    while shard_column in map(str.lower, schema.names):
        shard_column += "_"
    assigned = rows.join(F.broadcast(ranges), "path").where(
        "position BETWEEN first AND last"
    )
    assigned.select("row.*", F.col("shard").alias(shard_column)).write.partitionBy(
        shard_column
    ).parquet(folder)
    stats = _collect_file_stats(
        _with_file_position(
            spark.read.schema(schema).parquet(escape_glob_path(folder))
        ),
        row_size,
    )
    return [
        ShardFile(int(path.split("/")[-2].partition("=")[2]), path, count, size)
        for path, count, size in stats
    ]


def _clamp_to_positive(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(1))


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        row_as_struct(df),
        metadata.file_path.alias("path"),
        metadata.row_index.alias("position"),
    )


def _scan_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read rows with their file path and row index. Spark reports percent-encoded paths but expects decoded ones."""
    return _with_file_position(
        spark.read.schema(schema).parquet(
            *(escape_glob_path(unquote(path)) for path in paths)
        )
    )


def _collect_file_stats(df: DataFrame, row_size: Column) -> list[tuple[str, int, int]]:
    """Collect each file's path, row count and size. This is one record per file, like Spark's own file index."""
    return sorted(
        map(
            tuple,
            df.groupBy("path")
            .agg(F.count("*"), F.sum(_clamp_to_positive(row_size)))
            .collect(),
        )
    )


def _create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    values = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, values))), schema)
