"""Tests for hash-bucketed fact and master tables, and relabeling after lookup changes. All facilities are fictional."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    entry,
    make_fact,
    create_dataframe,
    create_tables,
    make_value_set_response,
)
from tests.compare import collect_sorted_rows
from tritally import Store, Tables
from tritally.jobs.landings import load_landings
from tritally.jobs.relabel import LABELS, relabel_master
from tritally.operators.master import master_rows
from tritally.sinks.buckets import BucketSpec
from tritally.sinks.table import Table

UNITS = [
    (f"unit{n}", "KHIS", f"Clinic {n}", None, str(10_000 + n)) for n in range(24)
] + [("hub", "KHIS", "Hub")]
KEYS = [
    *(
        {"org_unit": unit, "period_code": period}
        for unit, *_ in [*UNITS, ("new",)]
        for period in ("202405", "202406")
    ),
    *({"org_unit": "hub", "data_element": f"element{n}"} for n in range(30)),
]


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    facts = [make_fact(data_id, **key) for data_id, key in enumerate(KEYS)]
    return create_tables(
        spark,
        data_values=facts,
        org_units=UNITS,
        data_elements=[("positives", "KHIS", "Found HV01-17")],
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), buckets=4)


def assert_master_matches_rebuild(tables: Tables, store: Store) -> None:
    rebuilt_df = master_rows(store.table("data_values").read(), tables, "KHIS")
    assert collect_sorted_rows(store.master("KHIS").read()) == collect_sorted_rows(
        rebuilt_df
    )


@contextmanager
def unreadable_but_for(table: Table, partitions: Collection[str]) -> Iterator[None]:
    """Temporarily corrupt the table's Parquet files outside the given partitions."""
    other_dirs = set(table.folders()) - set(table.folders(partitions))
    original_contents = {
        file: file.read_bytes()
        for directory in other_dirs
        for file in Path(directory).glob("*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_buckets_are_sized_by_largest_period_and_spread_skewed_keys(spark):
    unit_expr = "if(id % 3 = 0, 'hub', string(id % 997)) AS org_unit"
    period_expr = "if(id < 8000, 'a', 'b') AS period_code"
    facts_df = spark.range(9000).selectExpr(
        unit_expr, period_expr, "string(id % 101) AS data_element"
    )
    bucket_spec = BucketSpec.fitting(facts_df, rows_per_bucket=1000)
    assert (
        bucket_spec == BucketSpec(8, ("hub",))
        and BucketSpec.fitting(facts_df) == BucketSpec()
    )
    assert (
        max(
            Counter(collect_sorted_rows(facts_df.select(bucket_spec.of_row()))).values()
        )
        < 1.5 * 9000 / 8
    )


def test_single_row_load_reads_one_bucket_and_logs_period_totals(spark, tables, store):
    responses = [
        make_value_set_response(
            day, entry("7", orgUnit=f"unit{day}"), fetched_at=datetime(2025, 1, day)
        )
        for day in (1, 2)
    ]
    load_landings(
        tables.replacing(
            api_responses=create_dataframe(spark, "api_responses", responses[:1])
        ),
        store,
    )
    facts = store.table("data_values")
    history = store.table("value_history")
    master = store.master("KHIS")
    changed_df = create_dataframe(
        spark, "data_values", [make_fact(0, org_unit="unit2")]
    )
    with (
        unreadable_but_for(facts, facts.partitions_of(changed_df)),
        unreadable_but_for(history, history.partitions_of(changed_df)),
        unreadable_but_for(master, master.partitions_of(changed_df)),
    ):
        log_df = load_landings(
            tables.replacing(
                api_responses=create_dataframe(spark, "api_responses", responses)
            ),
            store,
        )
    assert collect_sorted_rows(log_df, "changed", "facts_after", "versions_after") == [
        (1, 56, 57),
        (1, 56, 58),
    ]


def test_bucket_count_grows_with_loaded_data(spark, tables, store):
    def make_daily_response(day: int, num_units: int) -> dict:
        entries = (entry(str(day), orgUnit=f"unit{n}") for n in range(num_units))
        return make_value_set_response(day, *entries, fetched_at=datetime(2025, 1, day))

    growing_store = Store(spark, store.root, rows_per_bucket=10)
    responses_df = create_dataframe(
        spark,
        "api_responses",
        [
            make_daily_response(1, 2),
            make_daily_response(2, 40),
            make_daily_response(3, 1),
        ],
    )
    input_tables = tables.replacing(
        data_values=tables["data_values"].limit(0), api_responses=responses_df
    )
    bucketed_tables = (
        growing_store.table("data_values"),
        growing_store.table("value_history"),
        growing_store.master("KHIS"),
    )
    for day, expected_buckets in ((1, 1), (2, 4), (3, 4)):
        versions = [table.version() for table in bucketed_tables]
        log_df = load_landings(input_tables, growing_store, through=date(2025, 1, day))
        assert {table.buckets().count for table in bucketed_tables} == {
            expected_buckets
        }

    assert [
        len(table.partitions_changed_since(version))
        for table, version in zip(bucketed_tables, versions)
    ] == [1, 1, 1]
    assert collect_sorted_rows(log_df, "versions_after", "facts_after", "changed") == [
        (2, 2, 0),
        (42, 40, 2),
        (43, 40, 1),
    ]
    assert_master_matches_rebuild(tables, growing_store)


def test_relabel_backfills_rows_appended_before_their_lookup_entry(
    spark, tables, store
):
    master = store.master("KHIS")
    incomplete_lookups = tables.replacing(
        org_units=create_dataframe(spark, "org_units", UNITS[1:])
    )
    for data_id, lookups in enumerate((incomplete_lookups, tables)):
        master.append(
            master_rows(
                tables["data_values"].where(f"data_id = {data_id}"), lookups, "KHIS"
            ),
            {LABELS: None},
        )
    assert collect_sorted_rows(
        relabel_master(tables, store, "KHIS"), "data_id", "old_site_code"
    ) == [(0, None)]
    assert collect_sorted_rows(master.read(), "data_id", "site_code") == [
        (0, "10000"),
        (1, "10000"),
    ]
