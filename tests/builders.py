"""Builders for small test tables. All facilities, accounts and counts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tritally import Tables
from tritally.operators.relations import BROADCAST_LIMIT_SETTING
from tritally.schemas import SCHEMAS
from tritally.sinks.folder import Folder

Row = Mapping[str, Any]

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def create_arrow_table(schema: str, rows: Iterable[Row | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls.

    `schema` is either a table name or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Row | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def create_tables(spark: SparkSession, **rows: Iterable[Row | tuple]) -> Tables:
    """Build `Tables` from rows keyed by table name. Unspecified tables are empty."""
    return Tables(
        spark,
        **{name: create_dataframe(spark, name, rows.get(name, [])) for name in SCHEMAS},
    )


def write_tables(data_dir: Path, **rows: Iterable[Row | tuple]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate `expression` over a `text` column containing `texts` and return the results in input order."""
    df = create_dataframe(spark, "place int, text string", enumerate(texts)).select(
        "place", expression
    )
    return [value for _, value in sorted(df.collect(), key=lambda row: row[0])]


def make_fact(data_id: int, value_text: str | None = "1", **overrides: Any) -> dict:
    key = {
        "source_system": "KHIS",
        "data_element": "positives",
        "org_unit": "hill",
        "period_code": "202406",
        "category_combo": "default",
        "attribute_combo": "team",
    }
    return {"data_id": data_id, "value_text": value_text} | key | overrides


def entry(value: str | None = "1", **overrides: Any) -> dict:
    """Build a `dataValues` entry with the same default key as `make_fact`."""
    key = {
        "dataElement": "positives",
        "orgUnit": "hill",
        "period": "202406",
        "categoryOptionCombo": "default",
        "attributeOptionCombo": "team",
    }
    return {"value": value} | key | overrides


def make_response(
    response_id: int, feed: str, subject: str, body: dict | str | None, **overrides: Any
) -> dict:
    return {
        "response_id": response_id,
        "request_id": response_id,
        "page_no": 1,
        "feed": feed,
        "source_system": "NDW" if feed == "extract" else "KHIS",
        "subject": subject,
        "fetched_at": datetime(2025, 1, 1) + timedelta(minutes=response_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def make_value_set_response(response_id: int, *entries: dict, **overrides: Any) -> dict:
    return make_response(
        response_id, "data_values", "CT", {"dataValues": entries}, **overrides
    )


def make_facility_row(org_unit: str | None, *values: str | None) -> list:
    location = [
        "Country",
        "North County",
        "Hill Sub County",
        "East Ward",
        "Clinic",
        org_unit,
        "Clinic",
        "10001",
        "",
    ]
    return [*location, *values]


def make_analytics_response(
    response_id: int, subject: str, period: str | None, *rows: list, **overrides: Any
) -> dict:
    dates = {
        "period_code": period,
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 12, 31),
    }
    return make_response(
        response_id, "analytics", subject, {"rows": rows}, **dates | overrides
    )


def make_analytics_fact(
    fact_id: int,
    data_element: str,
    period_code: str,
    reported: int | None = 1,
    **overrides,
) -> dict:
    location = {
        "county_name": "North",
        "sub_county_name": "Hill",
        "ward_name": "East",
        "facility_name": "Clinic",
    }
    defaults = {
        "org_unit": "hill",
        "site_code": "10001",
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 6, 30),
    }
    fact = {
        "fact_id": fact_id,
        "data_element": data_element,
        "period_code": period_code,
        "reported": reported,
    }
    return location | defaults | fact | overrides


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(
    table: str, expected: type[Exception] = SimulatedJobFailure
) -> Iterator[None]:
    """Inject a failure between writing and committing the files for `table`, and assert that `expected` is raised."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/store/{table}"):
            raise SimulatedJobFailure(table)
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(expected):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
