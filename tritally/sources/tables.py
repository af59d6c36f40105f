"""Read stored input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tritally.presets import RAW_SOURCES
from tritally.schemas import SCHEMAS, get_column_names
from tritally.sinks.folder import Folder
from tritally.sinks.table import Table

# One folder of tables, or several in order of precedence.
DataDir = str | Sequence[str]


class Tables:
    """Lazily loaded input tables, accessed by name, e.g. `tables["data_values"]`.

    Each table is read from the first of `folders` that contains it, either as job output in `<name>` or as plain
    Parquet in `<name>.parquet`. A DataFrame passed as a keyword argument (e.g. from a database) takes precedence.
    """

    def __init__(self, spark: SparkSession, *folders: DataDir, **overrides: DataFrame):
        self.spark = spark
        self._folders = [
            path
            for data_dir in folders
            for path in ([data_dir] if isinstance(data_dir, str) else data_dir)
        ]
        self._given = overrides
        self._frames = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.get(name)
        if table is None:
            raise FileNotFoundError(f"No table {name!r} in {self._folders}.")
        return table

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it is not found."""
        if self._frames.get(name) is None:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is not found (e.g. before the initial load)."""
        table = self.get(name)
        return (
            self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
            if table is None
            else table
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        tables = Tables(self.spark, *self._folders, **self._given | overrides)
        tables._frames = self._frames | overrides
        return tables

    def reopened(self) -> Tables:
        """Return a copy that keeps the overrides and reloads all other tables from storage on next access."""
        return Tables(self.spark, *self._folders, **self._given)

    def _open(self, name: str) -> DataFrame | None:
        """Locate and read a table. Lookup tables are published per source system, so each is resolved separately."""
        dfs_by_system: dict[str, DataFrame] = {}
        for path in self._folders:
            folder = Folder(self.spark, path)
            if folder.has(name):
                if (
                    full_df := self._published(name, f"{folder.path}/{name}")
                ) is not None:
                    return full_df
                published = {
                    system: self._published(name, f"{folder.path}/{name}/{system}")
                    for system in RAW_SOURCES
                }
                dfs_by_system = {
                    system: df for system, df in published.items() if df is not None
                } | dfs_by_system
                if len(dfs_by_system) == len(RAW_SOURCES):
                    break
            if folder.has(f"{name}.parquet"):
                parquet_df = self.spark.read.schema(SCHEMAS[name]).parquet(
                    folder.for_reading(f"{name}.parquet")
                )
                fallback_df = (
                    parquet_df.where(~parquet_df.source_system.isin(*dfs_by_system))
                    if dfs_by_system
                    else parquet_df
                )
                return reduce(DataFrame.union, dfs_by_system.values(), fallback_df)
        return (
            reduce(DataFrame.union, dfs_by_system.values()) if dfs_by_system else None
        )

    def _published(self, name: str, path: str) -> DataFrame | None:
        table = Table(self.spark, path)
        return table.read().select(*get_column_names(name)) if table.exists() else None
