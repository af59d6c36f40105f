"""Tests for the raw fact loader and its downstream master tables."""

from __future__ import annotations

import json
import os

import pytest

from tests.builders import (
    entry,
    make_fact,
    create_dataframe,
    stopped_before_publishing,
    create_tables,
    make_value_set_response,
)
from tests.compare import collect_sorted_rows
from tritally import Store, Tables
from tritally.jobs.history import write_value_history
from tritally.jobs.masters import build_master, build_wide_master

COMPARED_COLUMNS = (
    "data_id",
    "period_code",
    "category_combo",
    "value_text",
    "comment_text",
)
EXPECTED_LOADED_ROWS = [
    (10, "202406", "default", "9", None),
    (30, "202405", "default", "3", None),
    (32, "202406", "girls", "7", "second"),
]


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    return create_tables(
        spark,
        data_values=[
            make_fact(20, "2"),
            make_fact(10, "1", comment_text="first"),
            make_fact(30, "3", period_code="202405"),
        ],
        api_responses=[
            make_value_set_response(2, entry("9", lastUpdated="2020-01-01T00:00:00")),
            make_value_set_response(
                1,
                entry(
                    "5", lastUpdated="2024-01-01T00:00:00", comment="newer, but earlier"
                ),
                entry("7", categoryOptionCombo="girls", comment="second"),
            ),
            make_value_set_response(3, entry("99"), http_status=503, request_id=2),
            # This response body is intentionally truncated.
            make_value_set_response(4)
            | {"body": json.dumps({"dataValues": [entry("99")]})[:-1]},
        ],
    )


def landing(tables: Tables, *responses: dict) -> Tables:
    return tables.replacing(
        api_responses=create_dataframe(tables.spark, "api_responses", responses)
    )


def test_incremental_history_matches_full_load(tables, store):
    first_response = make_value_set_response(1, entry("2"), entry("5"))
    second_response = make_value_set_response(
        2, entry("5"), entry("2"), entry(period="202407")
    )
    with stopped_before_publishing("value_history"):
        write_value_history(landing(tables, first_response, second_response), store)
    for batch in (
        [first_response],
        [second_response],
        [first_response, second_response],
    ):
        incremental_df = write_value_history(landing(tables, *batch), store)
    june_df = incremental_df.where("period_code = '202406'")
    assert collect_sorted_rows(
        june_df, "version_no", "value_text", "deliveries", "known_until", "is_current"
    ) == [
        (1, "1", 1, None, False),
        (2, "2", 2, first_response["fetched_at"], False),
        (3, "5", 2, second_response["fetched_at"], False),
        (4, "2", 1, None, True),
    ]
    full_load_df = write_value_history(
        landing(tables, first_response, second_response), Store.scratch(tables.spark)
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_load_df)


def test_master_rebuild_is_idempotent_and_atomic(tables, store):
    original_rows = collect_sorted_rows(build_master(tables, store, "KHIS"))
    with stopped_before_publishing("khis_master"):
        build_master(
            tables.replacing(data_values=tables["data_values"].limit(1)), store, "KHIS"
        )
    assert collect_sorted_rows(store.master("KHIS").read()) == original_rows
    assert (
        collect_sorted_rows(build_master(tables, store, "KHIS")) == original_rows
        and len(original_rows) == 3
    )


def test_wide_master_is_written_once_to_separate_table(tables, store):
    with stopped_before_publishing("khis_wide_master"):
        build_wide_master(tables, store, "KHIS")
    assert build_wide_master(tables, store, "KHIS").count() == 3
    assert (
        build_wide_master(
            tables.replacing(data_values=tables["data_values"].limit(1)), store, "KHIS"
        ).count()
        == 3
    )
    assert not store.master("KHIS").exists()
