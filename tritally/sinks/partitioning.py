"""Table partitioning that bounds the partition count on dirty data while still supporting partition pruning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.periods import is_month, is_quarter
from tritally.presets import SOURCES
from tritally.sinks.buckets import BucketSpec

_SEPARATOR = "-"
_FALLBACK_PARTITION = "other"
_BUCKET_MARKER = "-bucket"

_PARTITION_VALUE_VALIDATORS = {
    "source_system": lambda system: system.isin(*SOURCES),
    "period_code": lambda period: is_month(period) | is_quarter(period),
}


@dataclass(frozen=True)
class Partitioning:
    """Partitions by the valid values of `columns` (`KHIS-202406`) and optionally by bucket (`KHIS-202406-bucket7`).

    Invalid values fall back to `other`. The partition columns are also stored in the data files, because folder
    names cannot distinguish null from an empty string.
    """

    columns: tuple[str, ...]
    buckets: BucketSpec = BucketSpec()

    def name_of_row(self) -> Column:
        """Return an expression for a row's partition name."""
        values = {name: F.col(name) for name in self.columns}
        segments = [
            F.when(_PARTITION_VALUE_VALIDATORS[name](value), value).otherwise(
                _FALLBACK_PARTITION
            )
            for name, value in values.items()
        ]
        name = F.concat_ws(_SEPARATOR, *segments)
        return (
            name
            if self.buckets.count == 1
            else F.concat(
                name, F.lit(_BUCKET_MARKER), self.buckets.of_row().cast("string")
            )
        )

    def is_regular(self, partition: str) -> bool:
        """Return whether a partition name has no fallback segment, so that its column values can be parsed from it."""
        return _FALLBACK_PARTITION not in partition.split(_SEPARATOR)

    def values_in(self, partition_col: str) -> dict[str, Column]:
        """Return expressions that parse `columns` from a column of non-fallback partition names."""
        return {
            name: F.substring_index(
                F.substring_index(partition_col, _SEPARATOR, position), _SEPARATOR, -1
            )
            for position, name in enumerate(self.columns, start=1)
        }


def parse_partition_name(partition: str) -> tuple[str, int]:
    """Split a partition name into its base name and bucket ID."""
    base_name, _, bucket_id = partition.partition(_BUCKET_MARKER)
    return base_name, int(bucket_id or 0)


BY_PERIOD = Partitioning(("period_code",))
BY_SYSTEM_AND_PERIOD = Partitioning(("source_system", "period_code"))
