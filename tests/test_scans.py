"""Test that loads scan the stored facts only a few times and still handle edge cases. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.builders import (
    entry,
    make_fact,
    create_dataframe,
    make_value_set_response,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.costs import measured
from tritally import Store, Tables
from tritally.jobs.masters import master_incremental_refresh
from tritally.operators import relations
from tritally.operators.master import master_rows
from tritally.presets import RAW_SOURCES
from tritally.specs import load_sql_spec

NUM_FACTS = 4000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write regular and edge-case facts, plus incoming entries that update, clear, resend and insert values."""
    regular_facts = [
        make_fact(i, str(i), org_unit=f"unit{i}") for i in range(NUM_FACTS)
    ]
    edge_cases = [
        make_fact(NUM_FACTS, "5", org_unit="unit0"),
        make_fact(NUM_FACTS + 1, "6", org_unit=None),
        make_fact(NUM_FACTS + 2, None, org_unit=None),
        make_fact(NUM_FACTS + 3, "", period_code=None),
    ]
    incoming_entries = [
        entry("7", orgUnit="unit1"),
        entry("2", orgUnit="unit2"),
        entry(None, orgUnit="unit3"),
        entry("8", orgUnit=None),
        entry(None, period=None),
        entry("3"),
        entry("4"),
        entry("", orgUnit="new"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_changes"),
        data_values=[*regular_facts, *edge_cases],
        api_responses=[
            make_value_set_response(1, *incoming_entries),
            make_value_set_response(2),
        ],
        data_elements=[("positives", "KHIS", "Found HV01-17")],
        org_units=[
            (unit, "KHIS", "Clinic", None, "10001")
            for unit in ("unit0", "unit1", "hill")
        ],
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_upsert_handles_null_and_duplicate_ids_regardless_of_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(relations, "_FILTER_WORDS", filter_words)
    schema = "text string, id bigint"
    stored_df = create_dataframe(
        spark,
        schema,
        [("a", 1), ("b", 1), ("c", 2), ("c", 2), (None, 3), ("d", 4), ("e", None)],
    )
    updates_df = create_dataframe(
        spark, schema, [(None, 1), ("f", None), ("g", 5), ("g", 5)]
    )
    deletes_df = create_dataframe(spark, "id bigint", [(4,)])
    expected = [
        (None, 1),
        (None, 3),
        ("c", 2),
        ("c", 2),
        ("e", None),
        ("f", None),
        ("g", 5),
        ("g", 5),
    ]
    assert (
        collect_sorted_rows(
            relations.upsert_rows(stored_df, updates_df, "id", deletes_df)
        )
        == expected
    )
    assert collect_sorted_rows(
        relations.upsert_rows(stored_df, updates_df.limit(0), "id")
    ) == collect_sorted_rows(stored_df)
    assert collect_sorted_rows(
        relations.upsert_rows(stored_df.limit(0), updates_df, "id")
    ) == collect_sorted_rows(updates_df)


@pytest.fixture
def counting_store(spark, store, monkeypatch) -> Store:
    """Patch the scratch store for dry runs with buckets so small that sizing them requires counting the facts."""
    scratch_store = Store(spark, store.root, rows_per_bucket=2 * NUM_FACTS)
    monkeypatch.setattr(Store, "scratch", lambda spark: scratch_store)
    return scratch_store


def test_initial_refresh_sizes_both_masters_and_finds_duplicates_only_once(
    spark, folder, counting_store, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        changes_df = master_incremental_refresh(spark, folder)
    assert_matches_sql(changes_df, load_sql_spec("master_incremental_refresh"), folder)
    facts_table = counting_store.table("data_values")
    master_table = counting_store.master("KHIS")
    assert collect_sorted_rows(master_table.read()) == collect_sorted_rows(
        master_rows(facts_table.read(), Tables(spark, folder), "KHIS")
    )
    assert {counting_store.master(system).buckets() for system in RAW_SOURCES} == {
        facts_table.buckets()
    }
    assert metrics.rows_read < 13 * NUM_FACTS
