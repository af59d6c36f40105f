"""Parsing of manually entered text into numbers and timestamps. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column

_LEADING_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
_SHORT_DIGITS_PATTERN = r"\A\d{1,9}\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d:?\d\d)?\z"
)
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def parse_leading_number(text: ColumnOrName) -> Column:
    """Parse the numeric prefix as a double: `'12 pax'` becomes 12, `'n/a'` becomes 0 and null stays null."""
    text = as_column(text)
    return (
        # Fast path: nearly all values are short digit strings, which are much cheaper to parse as integers.
        F.when(text.rlike(_SHORT_DIGITS_PATTERN), text.cast("int").cast("double"))
        .when(
            text.rlike(_LEADING_NUMBER_PATTERN),
            F.regexp_extract(text, _LEADING_NUMBER_PATTERN, 1).cast("double"),
        )
        .when(text.isNotNull(), 0.0)
    )


def value_class(text: ColumnOrName) -> Column:
    """Classify the text by how much of it `parse_leading_number` can parse."""
    text = as_column(text)
    return (
        F.when(text.isNull(), "missing")
        .when(text.rlike(r"\A\d+\z"), "plain")
        .when(text.rlike(_LEADING_NUMBER_PATTERN + r"\s*\z"), "numeric")
        .when(text.rlike(_LEADING_NUMBER_PATTERN), "prefix")
        .otherwise("no_number")
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces. Invalid input (`''`, `'79.0'`) returns null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a local timestamp, ignoring its UTC offset. Invalid input returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz"),
    )


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
