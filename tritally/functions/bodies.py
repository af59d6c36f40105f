"""Strict parsing of JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "tritally_end_of_body"


def is_json_object(body: ColumnOrName) -> Column:
    """Return whether the body is exactly one well-formed JSON object. The result is never null.

    Spark's JSON parsers stop after the first value and ignore trailing content. Wrapping the body in an
    array, followed by a sentinel element, forces them to parse the entire string.
    """
    body = as_column(body)
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    sentinel_flags = F.from_json(
        wrapped_body, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    return body.rlike(r"\A\s*\{") & sentinel_flags.eqNullSafe(
        F.expr("array(NULL, true)")
    )


def parse_json_array(body: ColumnOrName, key: str, element_type: str) -> Column:
    """Parse the array under a top-level key as `element_type` elements, or return null if there is no such array.

    Spark nulls the whole array if any element does not match the schema. Only in that case, fall back to parsing
    each element separately, so invalid elements become null and the rest keep their values and positions.
    """
    typed_array = F.from_json(
        body, f"`{key}` array<{element_type}>", _STRICT_JSON_OPTIONS
    )[key]
    string_array = F.from_json(body, f"`{key}` array<string>", _STRICT_JSON_OPTIONS)[
        key
    ]
    return F.coalesce(
        typed_array,
        F.transform(
            string_array, lambda x: F.from_json(x, element_type, _STRICT_JSON_OPTIONS)
        ),
    )


def extract_json_string(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant, or return null for any other type, including numbers."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_column(value).cast("string")
    )
