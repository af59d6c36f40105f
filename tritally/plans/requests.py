"""Build the HTTP requests required by load runs as DataFrame rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import month_code_of_date
from tritally.operators.relations import broadcast_if_small, join_null_safe
from tritally.plans.windows import accepted_runs, calendar_months, stepped_months
from tritally.plans.work import FETCH, RUN_CHOICES, work_grid
from tritally.presets import DATIM, KHIS, NDW, RAW_SOURCES, WAREHOUSE_INDICATORS
from tritally.schemas import ELEMENT_PERIOD_KEY
from tritally.sources.analytics import ELEMENT_SEPARATOR
from tritally.sources.metadata import LOOKUPS
from tritally.sources.responses import ANALYTICS, DATA_VALUES, EXTRACT, METADATA
from tritally.sources.tables import DataDir, Tables

# API path templates for the source systems. Each placeholder is a column name.
DATA_VALUES_PATH = (
    "/api/dataValueSets?dataSet={subject}&startDate={window_start}&endDate={window_end}"
    "&orgUnit={area_unit}&children=true"
)
METADATA_PATH = "/api/{subject}?fields=id,name,shortName&paging=false"
ORG_UNITS_PATH = "/api/{subject}/{area_unit}?fields=id,name,code&paging=false&includeDescendants=true"
ANALYTICS_PATH = (
    "/analytics?dimension=ou:LEVEL-5;&dimension=dx:{subject};&dimension=pe:{period_code};"
    "&displayProperty=NAME&showHierarchy=true&tableLayout=true&columns=dx;pe&rows=ou"
    "&hideEmptyRows=true&paging=false"
)
AREA_ANALYTICS_PATH = ANALYTICS_PATH.replace("LEVEL-5;", "LEVEL-5;{area_unit}")
EXTRACT_PATH = (
    "/api/Dataset/v2?pageNumber={page_no}&pageSize={page_size}&code=DEA&name=DataExchange"
    "&indicatorName={subject}&period={period_code}"
)

# Default data sets per source system.
DATA_SETS = {KHIS: ("CT", "PMTCT", "HIV_TB"), DATIM: ("facility", "community")}

# Columns that describe a request, independent of the run that needs it.
REQUEST_COLUMNS = """
    source_system feed subject area_unit period_code start_date end_date page_no page_size request_path""".split()

# Runs that share this key need the same analytics elements.
_BATCH_GROUP_KEY = [*RUN_CHOICES, "period_code"]


@dataclass(frozen=True)
class FeedSettings:
    """Configuration of the data a deployment requests, using each source system's own IDs.

    Data values and org units are requested once per entry in `root_units`, as are analytics tables when
    `analytics_by_area` is set. A response body must fit in one row, so for a large country list its areas instead.
    """

    data_sets: Mapping[str, Sequence[str]] = field(default_factory=DATA_SETS.copy)
    root_units: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: dict.fromkeys(RAW_SOURCES, ("ROOT",))
    )
    indicators: Sequence[str] = WAREHOUSE_INDICATORS
    page_size: int = 5000
    elements_per_request: int = 5
    analytics_by_area: bool = False

    def __post_init__(self):
        if any(
            isinstance(ids, str)
            for ids in (
                *self.data_sets.values(),
                *self.root_units.values(),
                self.indicators,
            )
        ):
            raise ValueError(
                "Data sets, root units and indicators are lists, even where there is only one."
            )


def request_path(template: str) -> Column:
    """Fill the template's placeholders with column values. URL encoding is left to the transport."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column:
            parts.append(F.expr(f"CAST({column} AS string)"))
    return F.concat(*parts)


def _select_request_columns(df: DataFrame, origin_col: str = "run_id") -> DataFrame:
    """Select `origin_col` and `REQUEST_COLUMNS`, with nulls for columns that do not apply to the feed."""
    optional_types = {
        "area_unit": "string",
        "period_code": "string",
        "page_size": "int",
    }
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in df.columns
    }
    has_dates = F.col("feed").isin(DATA_VALUES, ANALYTICS)
    date_cols = {
        "start_date": F.when(has_dates, df.window_start),
        "end_date": F.when(has_dates, df.window_end),
    }
    return df.withColumns({**null_cols, **date_cols, "page_no": F.lit(1)}).select(
        origin_col, *REQUEST_COLUMNS
    )


def build_raw_feed_requests(
    runs: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Build the requests for the data sets and three lookup lists of each accepted run and source system."""
    specs = []
    for system, areas in settings.root_units.items():
        specs += [
            (system, DATA_VALUES, data_set, areas)
            for data_set in settings.data_sets.get(system, ())
        ]
        specs += [
            (system, METADATA, lookup.kind, areas if lookup.has_code else [None])
            for lookup in LOOKUPS
        ]
    # Use a single JSON literal, since there may be thousands of areas.
    specs_json = json.dumps(
        [
            dict(zip(("source_system", "feed", "subject", "areas"), spec))
            for spec in specs
        ]
    )
    spec_schema = "struct<source_system: string, feed: string, subject: string, areas: array<string>>"
    subjects = F.inline(F.from_json(F.lit(specs_json), f"array<{spec_schema}>"))
    path = (
        F.when(F.col("feed") == DATA_VALUES, request_path(DATA_VALUES_PATH))
        .when(F.isnull("area_unit"), request_path(METADATA_PATH))
        .otherwise(request_path(ORG_UNITS_PATH))
    )
    requests = (
        accepted_runs(runs)
        .select("*", subjects)
        .withColumn("area_unit", F.explode("areas"))
    )
    return _select_request_columns(requests.withColumn("request_path", path))


def build_data_value_requests(ranges: DataFrame) -> DataFrame:
    """Build requests from `source_system`, `subject`, `area_unit`, `start_date` and `end_date`; keep other columns."""
    null_cols = {
        "period_code": F.lit(None).cast("string"),
        "page_size": F.lit(None).cast("int"),
    }
    return _with_range_path(
        ranges.withColumns(
            {"feed": F.lit(DATA_VALUES), "page_no": F.lit(1), **null_cols}
        )
    )


def _with_range_path(requests: DataFrame) -> DataFrame:
    windows = requests.withColumns(
        {"window_start": F.col("start_date"), "window_end": F.col("end_date")}
    )
    return windows.withColumn("request_path", request_path(DATA_VALUES_PATH)).drop(
        "window_start", "window_end"
    )


def _months_per_period() -> Column:
    """Return the period length in months. DATIM reports by calendar quarter, the other systems by month."""
    return F.when(F.col("source_system") == DATIM, 3).otherwise(1)


def _period_index(date_col: str) -> Column:
    return F.floor(
        (F.year(date_col) * 12 + F.month(date_col) - 1) / _months_per_period()
    )


def period_count() -> Column:
    """Count the source system's reporting periods that overlap a request's date range."""
    return _period_index("end_date") - _period_index("start_date") + 1


def period_bounds() -> dict[str, Column]:
    """Return the `first_period` and `last_period` codes of a request's date range."""

    def to_period_code(date_col: str) -> Column:
        quarter = F.format_string("%04dQ%d", F.year(date_col), F.quarter(date_col))
        return F.when(_months_per_period() == 3, quarter).otherwise(
            month_code_of_date(date_col)
        )

    return {
        "first_period": to_period_code("start_date"),
        "last_period": to_period_code("end_date"),
    }


def bisect_date_ranges(requests: DataFrame) -> DataFrame:
    """Split each multi-period data value request in two: the first half of its periods (rounded up) and the rest.

    The split falls on a period boundary because a source system only returns periods fully contained in the range.
    Splitting page `n` produces pages `2n` and `2n + 1` of the same request.
    """
    split_month = (
        _period_index("start_date") + F.ceil(period_count() / 2)
    ) * _months_per_period()
    split_date = F.add_months(
        F.make_date(F.lit(0), F.lit(1), F.lit(1)), split_month.cast("int")
    )
    halves = "stack(2, 2 * page_no, start_date, cut - 1, 2 * page_no + 1, cut, end_date) AS (half, first_day, last_day)"
    overrides = {
        "page_no": F.col("half"),
        "start_date": F.col("first_day"),
        "end_date": F.col("last_day"),
    }
    split_requests = (
        requests.withColumn("cut", split_date)
        .selectExpr("*", halves)
        .withColumns(overrides)
    )
    return _with_range_path(split_requests).select(*requests.columns)


def build_extract_requests(
    runs: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Build the first-page request for each accepted run, warehouse indicator and calendar month."""
    constants = {
        "source_system": NDW,
        "feed": EXTRACT,
        "page_no": 1,
        "page_size": settings.page_size,
    }
    return _select_request_columns(
        calendar_months(runs)
        .withColumn(
            "subject", F.explode(F.lit(list(settings.indicators)).cast("array<string>"))
        )
        .withColumns({name: F.lit(value) for name, value in constants.items()})
        .withColumn("request_path", request_path(EXTRACT_PATH))
    )


def _batch_elements(
    units: DataFrame, group_cols: Sequence[str], batch_size: int, *aggregations: Column
) -> DataFrame:
    """Batch each group's elements in catalog order, listing each batch's elements in `subject`."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy("row_no"))
    ordered_elements = F.sort_array(F.collect_list(F.struct("row_no", "data_element")))[
        "data_element"
    ]
    return (
        units.withColumn("batch_no", F.ceil(position / batch_size).cast("int"))
        .groupBy(*group_cols, "batch_no")
        .agg(
            F.count("*").cast("int").alias("element_count"),
            F.array_join(ordered_elements, ELEMENT_SEPARATOR).alias("subject"),
            *aggregations,
        )
    )


def build_element_batches(
    runs: DataFrame, tables: Tables, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Batch the pending elements of each run and month in catalog order, and add each batch's request path.

    Runs with the same options get the same batches in a month. Batches are therefore built once per group and
    then joined to the runs, which avoids building or shuffling the work grid for all runs.
    """
    months = stepped_months(runs)
    pending = work_grid(months.select(*_BATCH_GROUP_KEY).distinct(), tables).where(
        F.col("decision") == FETCH
    )
    batches = broadcast_if_small(
        _batch_elements(pending, _BATCH_GROUP_KEY, settings.elements_per_request)
    )
    return join_null_safe(months, batches, _BATCH_GROUP_KEY).withColumn(
        "request_path", request_path(ANALYTICS_PATH)
    )


def build_analytics_requests(
    runs: DataFrame, tables: Tables, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Build the analytics requests for all accepted runs, deduplicated by element and month.

    Each request spans the date ranges of its runs. Its `runs` column is the highest run count among its elements.
    """
    span = F.min("window_start").alias("window_start"), F.max("window_end").alias(
        "window_end"
    )
    months = (
        stepped_months(runs)
        .groupBy(*_BATCH_GROUP_KEY)
        .agg(*span, F.count("*").alias("runs"))
    )
    pending = work_grid(months, tables).where(F.col("decision") == FETCH)
    min_row_no = F.min("row_no").alias("row_no")
    deduplicated = pending.groupBy(*months.columns, "data_element").agg(min_row_no)
    units = deduplicated.groupBy(*ELEMENT_PERIOD_KEY).agg(
        min_row_no, *span, F.sum("runs").alias("runs")
    )
    batches = _batch_elements(
        units,
        ["period_code"],
        settings.elements_per_request,
        *span,
        F.max("runs").alias("runs"),
    )

    if settings.analytics_by_area:
        areas = F.from_json(
            F.lit(json.dumps(list(settings.root_units.get(KHIS, ())))), "array<string>"
        )
        batches = batches.withColumn("area_unit", F.explode(areas))
    path = request_path(
        AREA_ANALYTICS_PATH if settings.analytics_by_area else ANALYTICS_PATH
    )
    requests = batches.withColumns(
        {"source_system": F.lit(KHIS), "feed": F.lit(ANALYTICS), "request_path": path}
    )
    return _select_request_columns(requests, "runs")


def feed_request_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the data value, metadata and warehouse extract requests for every accepted run."""
    runs = Tables(spark, data_dir)["load_runs"]
    requests = build_raw_feed_requests(runs).unionByName(build_extract_requests(runs))
    return requests.select(
        "run_id", "source_system", "feed", "subject", "period_code", "request_path"
    )


def analytics_request_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the analytics requests per accepted run and month, with pending elements in batches of up to five."""
    tables = Tables(spark, data_dir)
    return build_element_batches(tables["load_runs"], tables).select(
        "run_id", "period_code", "batch_no", "element_count", "subject", "request_path"
    )
