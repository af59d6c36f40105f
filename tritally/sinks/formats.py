"""File formats configured for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# RFC 4180 quoting. Spark trims values on write by default, but whitespace in labels and codes is significant.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

PARQUET = FileFormat("parquet")

# Null is written as an unquoted empty field and an empty string as "". Setting `nullValue` to a sentinel that never
# occurs in the data stops the reader from converting empty strings to null.
CSV = FileFormat(
    "csv", _CSV_OPTIONS, {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0null\0"}
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}
