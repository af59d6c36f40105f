"""Versioned tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, and an interrupted append leaves
partial output behind. Every write here therefore goes to a new folder, and is committed only once a small version
file references it:

    <table>/data/write=<id>/[part=<partition>/]    immutable data files written by Spark
    <table>/versions/0000000007.json               the schema and the folders that make up the table

Nothing is ever deleted, so a job can read a table while rewriting it, and an interrupted job leaves the
previous version readable. `Table.unused_folders` lists the folders that a retention policy may delete.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.session import default_setting
from tritally.sinks.buckets import BucketSpec
from tritally.sinks.folder import Folder
from tritally.sinks.formats import FORMATS, PARQUET, FileFormat
from tritally.sinks.partitioning import Partitioning, parse_partition_name

_WRITE_COLUMN = "write"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

# Limit on open file writers per task. A task falls back to a sort, which may spill, only if it writes more partitions.
_MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 96
# With more buckets per period, each task would write a small file to every bucket.
_MAX_BUCKETS_WITHOUT_SHUFFLE = 4

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    file_format: str = PARQUET.name
    schema: dict[str, Any] = field(default_factory=dict)
    partitioned_by: list[str] = field(default_factory=list)
    buckets: int = 1
    hubs: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        selected_partitions = sorted(
            self.folders if partitions is None else set(partitions)
        )
        return [
            f"data/{folder}"
            for name in selected_partitions
            for folder in self.folders.get(name, [])
        ]

    def without(self, base_version: _Version) -> _Version:
        base_folders = {
            folder for folders in base_version.folders.values() for folder in folders
        }
        new_folders = {
            name: [folder for folder in folders if folder not in base_folders]
            for name, folders in self.folders.items()
        }
        return replace(self, folders=new_folders)


class Table:
    """A versioned table at `path`. Only the path is required to read it.

    Each task writes one file per table partition in its input, without sorting. `rebalance` adds a shuffle to
    produce fewer, larger files, and is always applied to tables with many buckets. Each write can attach commit
    metadata as `notes`, such as the last assigned ID, which is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        file_format: FileFormat = PARQUET,
        rebalance: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitioning = partitioning
        self._format = file_format
        self._rebalance = rebalance
        self._seen_version = 0
        self._last_loaded = _Version()
        self.path = self._folder.path

    def rebalancing(self) -> Table:
        """Return a handle to this table with `rebalance` enabled, for appends that would accumulate small files."""
        return Table(
            self._spark, self.path, self._partitioning, self._format, rebalance=True
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version. Uncommitted writes are ignored."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number. Version files are listed only once, as streaming creates thousands."""
        if not self._seen_version:
            names = [
                name
                for name in self._folder.names_in("versions")
                if name.endswith(".json")
            ]
            self._seen_version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._folder.has(_version_file_path(self._seen_version + 1)):
            self._seen_version += 1
        return self._seen_version

    def note(self, key: str, default: Any = None, version: int | None = None) -> Any:
        """Return the latest commit metadata value for `key`, optionally as of `version`."""
        return self._load(self.version() if version is None else version).notes.get(
            key, default
        )

    def partitions_changed_since(self, version: int) -> list[str]:
        """Return the partitions that were written to or dropped after `version`."""
        previous = self._load(version).folders
        current = self._current().folders
        return sorted(
            name
            for name in previous | current
            if current.get(name) != previous.get(name)
        )

    def buckets(self) -> BucketSpec:
        """Return the bucket spec of the current version."""
        version = self._current()
        return BucketSpec(version.buckets, tuple(version.hubs))

    def partition_of_row(self) -> Column:
        """Return an expression for a row's partition name."""
        return replace(self._partitioning, buckets=self.buckets()).name_of_row()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that `df` maps to. There is at most one per system, calendar period and bucket."""
        return sorted(
            row[0] for row in df.select(self.partition_of_row()).distinct().collect()
        )

    def partitions_of_units(self, org_units: DataFrame) -> list[str]:
        """Return the partitions, across all periods, that may contain rows for `org_units`."""
        buckets = self.buckets()
        bucket_id = F.when(~buckets.is_hub(), buckets.of_row())
        bucket_keys = org_units.withColumn("data_element", F.lit(""))
        bucket_ids = {
            row[0] for row in bucket_keys.select(bucket_id).distinct().collect()
        }
        return [
            name
            for name in self._current().folders
            if bucket_ids & {None, parse_partition_name(name)[1]}
        ]

    def rows_in(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `df` to the rows that belong to the given partitions."""
        return df.where(self.partition_of_row().isin(list(partitions)))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folder paths of the current version, for external readers."""
        return [
            f"{self.path}/{folder}" for folder in self._current().folders_of(partitions)
        ]

    def pieces(self) -> dict[str, int]:
        """Return the number of writes that make up each partition."""
        return {name: len(folders) for name, folders in self._current().folders.items()}

    def unused_folders(self) -> list[str]:
        """Return the folders that the current version does not reference: entire writes and superseded partitions."""
        used, unused = set(self._current().folders_of()), []
        partly_used = {folder.rpartition("/")[0] for folder in used}
        for write_folder in (f"data/{name}" for name in self._folder.names_in("data")):
            names = (
                self._folder.names_in(write_folder)
                if write_folder in partly_used
                else []
            )
            unused += [
                f"{write_folder}/{name}"
                for name in names
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ] or [write_folder]
        return [f"{self.path}/{folder}" for folder in unused if folder not in used]

    def read(
        self, partitions: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions` or to rows written after version `since`.

        Later writes do not affect the result. Non-fallback partitions derive their partition values from the folder
        names, so any filter on those columns benefits from partition pruning.
        """
        version = self._current().without(self._load(since))
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        schema = StructType.fromJson(version.schema)
        partitioning = Partitioning(tuple(version.partitioned_by))
        selected_partitions = set(version.folders if partitions is None else partitions)
        prunable_partitions = set(
            filter(partitioning.is_regular, selected_partitions - {_UNPARTITIONED})
        )

        def scan_folders(
            folders: list[str], read_schema: StructType, **options: str
        ) -> DataFrame:
            file_format = FORMATS[version.file_format]
            paths = list(map(self._folder.for_reading, folders))
            return self._spark.read.load(
                paths,
                file_format.name,
                read_schema,
                **file_format.read_options,
                **options,
            )

        scans = []
        if folders := version.folders_of(prunable_partitions):
            partitioned_schema = (
                StructType([*schema])
                .add(_WRITE_COLUMN, "string")
                .add(_PARTITION_COLUMN, "string")
            )
            df = scan_folders(folders, partitioned_schema, basePath=f"{self.path}/data")
            scans.append(
                df.withColumns(partitioning.values_in(_PARTITION_COLUMN)).drop(
                    _WRITE_COLUMN, _PARTITION_COLUMN
                )
            )
        if folders := version.folders_of(selected_partitions - prunable_partitions):
            scans.append(scan_folders(folders, schema))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self._spark.createDataFrame([], schema).limit(0)
        )

    def create(self, df: DataFrame, notes: CommitMetadata | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self.replace(df, notes)
        return True

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table with `df`, using `buckets` if given and the current bucket spec otherwise."""
        self._write(self._current(), df, {}, notes, buckets or self.buckets())

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append `df` without rewriting existing files."""
        self.replace_partitions(df, [], notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Truncate the given partitions and append `df` in a single commit. Other partitions keep their files."""
        version = self._current()
        if version.number and _get_column_types(
            StructType.fromJson(version.schema)
        ) != _get_column_types(df.schema):
            raise ValueError(
                f"The columns of {self.path} differ from {df.schema.simpleString()}."
            )
        self._write(
            version,
            df,
            version.folders | {name: [] for name in partitions},
            notes,
            self.buckets(),
        )

    def _write(
        self,
        base_version: _Version,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        notes: CommitMetadata | None,
        buckets: BucketSpec,
    ) -> None:
        updated_folders = {
            name: [*retained_folders.get(name, []), folder]
            for name, folder in self._write_files(df, buckets).items()
        }
        version = _Version(
            number=base_version.number + 1,
            file_format=self._format.name,
            schema=df.schema.toNullable().jsonValue(),
            partitioned_by=(
                list(self._partitioning.columns) if self._partitioning else []
            ),
            buckets=buckets.count,
            hubs=list(buckets.hubs),
            folders=retained_folders | updated_folders,
            notes={**base_version.notes, **(notes or {})},
        )
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )

    def _write_files(self, df: DataFrame, buckets: BucketSpec) -> dict[str, str]:
        """Write `df` to a new folder and return the subfolder of each partition that received rows."""
        write_folder = f"{_WRITE_COLUMN}={uuid.uuid4().hex}"
        path = f"{self.path}/data/{write_folder}"
        if self._partitioning is None:
            df.write.save(path, self._format.name, **self._format.write_options)
            return {_UNPARTITIONED: write_folder}
        output_df = df.withColumn(
            _PARTITION_COLUMN,
            replace(self._partitioning, buckets=buckets).name_of_row(),
        )
        if self._rebalance or buckets.count > _MAX_BUCKETS_WITHOUT_SHUFFLE:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        with default_setting(
            df.sparkSession, _MAX_OPEN_FILES_CONF_KEY, str(_MAX_OPEN_FILES)
        ):
            output_df.write.save(
                path,
                self._format.name,
                partitionBy=_PARTITION_COLUMN,
                **self._format.write_options,
            )
        names = [
            name
            for name in self._folder.names_in(f"data/{write_folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_folder}/{name}"
            for name in names
        }

    def _load(self, number: int) -> _Version:
        if not number:
            return _Version()
        if (version := self._last_loaded).number != number:
            version = self._last_loaded = _Version(
                **json.loads(self._folder.read_text(_version_file_path(number)))
            )
        return version

    def _current(self) -> _Version:
        return self._load(self.version())


def _version_file_path(number: int) -> str:
    return f"versions/{number:010}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
