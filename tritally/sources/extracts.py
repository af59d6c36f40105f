"""Warehouse indicator extracts: paginated lists of one count per facility, in the form `{"extract": [...]}`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.bodies import parse_json_array, extract_json_string
from tritally.functions.periods import is_month
from tritally.functions.values import strip_whitespace, parse_integer
from tritally.presets import WAREHOUSE_INDICATORS
from tritally.session import checkpoint
from tritally.sources.responses import (
    EXTRACT,
    PAGE_KEY,
    is_valid_response,
    get_latest_valid_responses,
    filter_by_feed,
)
from tritally.sources.tables import DataDir, Tables

# Location fields are parsed as variants, because a code sent as a JSON number has lost its leading zeros and
# must not be coerced to a string.
_ENTRY_SCHEMA = """struct<
    FacilityCode: variant, FacilityName: variant, County: variant, period: string, indicator_value: string>"""
_LOCATION_FIELDS = {
    "site_code": "FacilityCode",
    "facility_name": "FacilityName",
    "county_name": "County",
}


@dataclass(frozen=True)
class ExtractScope:
    """The indicators and date range of the warehouse table. Every calendar month overlapping the range is included.

    Omitting a date leaves that end of the range unbounded.
    """

    start_date: date | None = None
    end_date: date | None = None
    indicators: tuple[str, ...] = WAREHOUSE_INDICATORS

    @classmethod
    def of_year(cls, year: int) -> ExtractScope:
        """Return a scope covering all indicators for one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def calls_in(self, responses: DataFrame) -> DataFrame:
        """Filter `responses` to the extracts whose requested indicator and month are in scope."""
        extract_responses = filter_by_feed(responses, EXTRACT).where(
            responses.subject.isin(list(self.indicators))
        )
        if self.start_date is None and self.end_date is None:
            return extract_responses
        date_bounds = self.start_date or date.min, self.end_date or date.max
        start_period, end_period = (
            f"{bound.year:04}{bound.month:02}" for bound in date_bounds
        )
        return extract_responses.where(
            responses.period_code.between(start_period, end_period)
            & is_month("period_code")
        )


def parse_extract_entries() -> Column:
    """Parse the entries in a response body, normalizing their location fields to trimmed strings."""

    def normalize_entry(entry: Column) -> Column:
        location_cols = (
            strip_whitespace(extract_json_string(entry[key])).alias(name)
            for name, key in _LOCATION_FIELDS.items()
        )
        return F.struct(
            *location_cols,
            entry.period.alias("period"),
            entry.indicator_value.alias("indicator_value"),
        )

    return F.transform(
        parse_json_array("body", "extract", _ENTRY_SCHEMA), normalize_entry
    )


def read_extracts(responses: DataFrame) -> DataFrame:
    """Return one warehouse fact per entry in each page's latest valid response, labeled with the requested indicator."""
    return flatten_extracts(
        get_latest_valid_responses(
            filter_by_feed(responses, EXTRACT), PAGE_KEY
        ).withColumn("entries", parse_extract_entries())
    )


def flatten_extracts(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each page's `entries` into warehouse facts, retaining the page's `passthrough_cols`."""
    return pages.selectExpr(
        "response_id",
        *passthrough_cols,
        "subject",
        "posexplode(entries) AS (position, entry)",
    ).select(
        "response_id",
        F.expr("position + 1 AS entry_no"),
        *passthrough_cols,
        *(f"entry.{name}" for name in _LOCATION_FIELDS),
        F.expr("entry.period AS period_code"),
        F.expr("substring(nullif(entry.period, ''), 5, 2) AS report_month"),
        F.expr("substring(nullif(entry.period, ''), 1, 4) AS report_year"),
        parse_integer("entry.indicator_value").alias("reported"),
        F.expr("CAST(NULL AS string) AS program_name"),
        F.expr("subject AS indicator_name"),
    )


def page_entry_count() -> Column:
    """Return the entry count of a response body: 0 if the array is missing, or null if the response is invalid."""
    entries = parse_json_array("body", "extract", "struct<period: string>")
    return F.when(is_valid_response(), F.coalesce(F.array_size(entries), F.lit(0)))


def summarize_pagination(responses: DataFrame) -> DataFrame:
    """Summarize each extract's pages from page 1 up to the first partial page or page without a valid response.

    Pages are not traversed sequentially. The last page is the lowest-numbered one that is partial, or expected but
    missing, so it can be found with a distributed `min` aggregation.
    """
    page_counts = checkpoint(
        filter_by_feed(responses, EXTRACT).select(
            *PAGE_KEY, "response_id", "page_size", page_entry_count().alias("size")
        )
    )
    is_valid_page = "size IS NOT NULL AND page_no >= 1"
    valid_pages = page_counts.where(is_valid_page).withColumn(
        "is_short", F.expr("coalesce(size < page_size, true)")
    )
    expected_pages = page_counts.selectExpr(
        "request_id",
        f"explode(array(1L, if({is_valid_page}, page_no + 1L, 1L))) AS page_no",
    )
    pages = (
        valid_pages.unionByName(expected_pages, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(
            *(
                F.max_by(name, "response_id").alias(name)
                for name in ("size", "is_short")
            )
        )
    )
    last_pages = (
        pages.where("size IS NULL OR is_short")
        .groupBy("request_id")
        .agg(F.expr("min(page_no) AS last_no"))
    )
    return (
        pages.join(last_pages, "request_id")
        .where("page_no <= last_no")
        .groupBy("request_id")
        .agg(
            F.expr("if(bool_or(is_short), 'complete', 'broken') AS outcome"),
            F.expr("CAST(count(size) AS int) AS pages_read"),
            F.expr("coalesce(sum(size), 0) AS entries"),
            F.expr(
                "coalesce(sum(size) FILTER (WHERE page_no > 1), 0) AS beyond_first_page"
            ),
        )
    )


def extract_paging(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report which ingested extracts are complete, and how many entries fetching only the first page would miss."""
    return summarize_pagination(Tables(spark, data_dir)["api_responses"])
