"""Validate landed HTTP responses and identify requests that have no valid response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.functions.bodies import is_json_object
from tritally.operators.numbering import NumberedRows, number_rows, with_offsets
from tritally.operators.relations import broadcast_if_small, get_latest_rows
from tritally.schemas import SCHEMAS
from tritally.session import checkpoint, materialize

DATA_VALUES = "data_values"
METADATA = "metadata"
ANALYTICS = "analytics"
EXTRACT = "extract"

# Retries share a request ID and page number. Only extracts and data values with a split date range have multiple pages.
REQUEST_KEY = ("request_id",)
PAGE_KEY = ("request_id", "page_no")

# The `error_text` of a call superseded by two calls that each cover half of its date range.
RANGE_SPLIT_REASON = "timed out; asked for again in halves"

# Sort key that orders entries by arrival across all response bodies.
ARRIVAL_ORDER = ("response_id", "entry_no")

_RESPONSES_PER_BLOCK = 65_536


def filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Return the responses for the given feed."""
    return responses.where(responses.feed == feed)


def landing_date(timestamp_col: str = "fetched_at") -> Column:
    """Return the fetch date. All data fetched on the same calendar date belongs to one landing."""
    return F.col(timestamp_col).cast("date")


def is_valid_response() -> Column:
    """Return whether a response has status 200 and a single well-formed JSON object as its body. Never null."""
    return F.expr("http_status <=> 200") & is_json_object("body")


def _with_failure_reason(responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "connection_failed")
        .when(status != 200, "error_status")
        .when(~is_json_object("body"), "malformed_body")
    )
    return responses.withColumn("reason", reason)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a failure `reason` column (null for valid responses) and drop the response body."""
    return _with_failure_reason(responses).drop("body")


def select_latest_valid_calls(
    validated_calls: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the latest valid call for each request or page."""
    return get_latest_rows(validated_calls.where("reason IS NULL"), key, "response_id")


def get_latest_valid_responses(
    responses: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
    validated_calls: DataFrame | None = None,
) -> DataFrame:
    """Return the latest valid response per key, with its body, by anti-joining the rest of `validated_calls`."""
    validated_calls = (
        checkpoint(validate_responses(responses))
        if validated_calls is None
        else validated_calls
    )
    calls = validated_calls.select("response_id", "reason", *key)
    excluded_ids = calls.join(
        select_latest_valid_calls(calls, key), "response_id", "anti"
    ).select("response_id")
    return responses.join(broadcast_if_small(excluded_ids), "response_id", "anti")


class ParsedCalls:
    """Calls with their bodies parsed once and materialized as `entries` arrays, so raw bodies are never shuffled.

    `calls` includes the arrays, `sized` keeps only their `entry_count`, and `screened` has neither column.
    """

    def __init__(self, calls: DataFrame, entries: Column):
        parsed = (
            _with_failure_reason(calls)
            .withColumn("entries", F.when(F.isnull("reason"), entries))
            .drop("body")
        )
        self.calls = materialize(
            parsed.withColumn("entry_count", F.expr("coalesce(array_size(entries), 0)"))
        )
        self.sized = self.calls.drop("entries")
        self.screened = self.sized.drop("entry_count")

    def numbered(
        self,
        selected_calls: DataFrame,
        id_offset: int = 0,
        ids_per_entry: Column | int = 1,
        by_landing: bool = False,
    ) -> NumberedRows:
        """Return `selected_calls` (a subset of `sized`) with their entries and an ID range reserved for each call.

        Each range starts after the call's `ids_before`, so IDs increase in arrival order without sorting the entries.
        With `by_landing`, calls are ordered by fetch date first, then by response ID.
        """
        id_count = (F.col("entry_count").cast("long") * ids_per_entry).alias("ids")
        block = F.expr(f"response_id div {_RESPONSES_PER_BLOCK}")
        block = F.struct(landing_date(), block) if by_landing else block
        sizes = selected_calls.select(
            F.lit(0).alias("feed"), "response_id", id_count, block.alias("block")
        ).where("ids > 0")
        id_ranges = with_offsets(
            sizes, "feed", F.col("block"), ["response_id"], "ids", "offset"
        )
        id_ranges = broadcast_if_small(
            id_ranges.selectExpr(
                "response_id", f"offset + {id_offset} AS ids_before", "ids"
            )
        )
        last_id = id_offset + (id_ranges.select(F.sum("ids")).first()[0] or 0)
        return NumberedRows(
            self.calls.join(id_ranges.drop("ids"), "response_id"), id_offset, last_id
        )


def get_failed_requests(
    validated_calls: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the latest call and the attempt count (`calls`) for each request or page with no valid response.

    A call whose date range was split is excluded; only its failed subranges are reported.
    """
    latest_calls = get_latest_rows(
        validated_calls,
        key,
        "response_id",
        F.expr("count(*) AS calls"),
        F.expr("count(reason) AS failures"),
    )
    return latest_calls.where(
        f"failures = calls AND NOT error_text <=> '{RANGE_SPLIT_REASON}'"
    ).drop("failures")


def read_landed_files(
    spark: SparkSession, path: str, **request_fields: object
) -> DataFrame:
    """Read a directory containing one response body per file into the `api_responses` schema.

    `request_fields` sets the columns shared by all files and must include `feed`, `source_system` and
    `subject`. Each file is treated as a separate request, ordered by modification time, then by path.
    """
    if missing := {"feed", "source_system", "subject"} - request_fields.keys():
        raise ValueError(f"Landed files need their {sorted(missing)}.")
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "value AS body",
        "_metadata.file_path AS file_path",
        """TIMESTAMP_NTZ '1970-01-01 00:00:00'
           + unix_millis(_metadata.file_modification_time) * INTERVAL '0.001' SECOND AS fetched_at""",
    )
    calls = number_rows(
        files, ["fetched_at", "file_path"], "response_id"
    ).rows.selectExpr(
        "*", "response_id AS request_id", "1 AS page_no", "200 AS http_status"
    )
    responses = calls.withColumns(
        {name: F.lit(value) for name, value in request_fields.items()}
    )
    return responses.to(StructType.fromDDL(SCHEMAS["api_responses"]))
