"""Tests for published tables: atomic commits, round-trip reads and data file retention."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_fact,
    create_dataframe,
    stopped_before_publishing,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tritally import Store, Tables
from tritally.session import (
    materialize,
    passing_scratch,
    run_concurrently,
    get_shared_dir,
)
from tritally.sinks.folder import Folder
from tritally.sinks.formats import CSV, PARQUET

COUNTS_SCHEMA = "period_code string, n int"


def test_uncommitted_table_does_not_exist(spark, store):
    table = store.table("counts")
    with stopped_before_publishing("counts"):
        table.create(create_dataframe(spark, COUNTS_SCHEMA, [("202401", 1)]))
    assert not table.exists() and len(table.unused_folders()) == 1
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create(create_dataframe(spark, COUNTS_SCHEMA, [("202401", 2)]))
    assert not table.create(create_dataframe(spark, COUNTS_SCHEMA, [("202401", 3)]))
    assert collect_sorted_rows(table.read()) == [("202401", 2)]


def test_failed_write_preserves_previous_version(spark, store):
    table = store.table("counts")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).select(
                F.expr("if(id = 8, raise_error('disk on fire'), id) AS id")
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_self_overwrite_preserves_open_reader_snapshot(spark, store):
    table = store.table("counts")
    table.replace(create_dataframe(spark, COUNTS_SCHEMA, [("202401", 1)]))
    snapshot_df = table.read()
    original_folders = table.folders()
    table.replace(snapshot_df.withColumn("n", snapshot_df.n + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("202401", 1)],
        [("202401", 2)],
    )
    assert table.unused_folders() == original_folders


@pytest.mark.parametrize("rebalance", [False, True])
def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path, rebalance
):
    table = Store(spark, tmp_path, rebalance).table("county_totals")
    edge_cases = [(None, 4), ("", 5), ("../x", 6)]
    table.replace(
        create_dataframe(
            spark,
            COUNTS_SCHEMA,
            [("202401", 1), ("202402", 2), ("2024Q1", 3), *edge_cases],
        ),
        {"kept": 1},
    )
    unchanged_folders = table.folders(["2024Q1", "other"])
    table.replace_partitions(
        create_dataframe(spark, COUNTS_SCHEMA, [("202401", 9)]),
        ["202401", "202402"],
        {"added": 2},
    )

    assert collect_sorted_rows(table.read()) == [
        *edge_cases,
        ("202401", 9),
        ("2024Q1", 3),
    ]
    assert table.folders(["2024Q1", "other"]) == unchanged_folders
    assert table.partitions_changed_since(1) == ["202401", "202402"]
    assert collect_sorted_rows(table.read(["202402", "unknown"])) == []
    assert collect_sorted_rows(table.read(since=1)) == [("202401", 9)]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=202401",
        "part=202402",
    ]
    assert not set(table.unused_folders()) & set(table.folders())
    assert (table.note("kept"), table.note("added")) == (1, 2)


def test_append_rejects_schema_mismatch(spark, store):
    table = store.table("counts")
    table.append(create_dataframe(spark, COUNTS_SCHEMA, [("202401", 1)]))
    with pytest.raises(ValueError, match="differ"):
        table.append(
            create_dataframe(spark, "period_code string, n string", [("202401", "1")])
        )


def test_create_text_rejects_second_writer(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("claim", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("claim", "second")
    assert folder.read_text("claim") == "first"


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_edge_case_values_round_trip(spark, store, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        "007",
        "#x",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "a\r\nb",
        "\r",
        "\n",
        "é😀",
    ]
    schema = "first string, ratio double, at timestamp_ntz, last string"
    df = create_dataframe(
        spark,
        schema,
        [
            (text, 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 123456), text)
            for text in texts
        ],
    )
    table = store.table("cells", file_format)
    table.replace(df)
    assert collect_sorted_rows(store.table("cells").read()) == collect_sorted_rows(df)


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    root = write_tables(tmp_path / "copy [1] {a,b}*", data_values=[make_fact(1)])
    table = Store(spark, root).table("khis_master")
    table.replace(Tables(spark, root)["data_values"])
    assert collect_sorted_rows(table.read(), "data_id") == [(1,)]


def test_tables_resolve_to_first_matching_directory(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "inputs", data_values=[make_fact(1)], load_ledger=[{"attempt_id": 7}]
    )
    store.table("data_values").replace(
        create_dataframe(spark, "data_values", [make_fact(2)])
    )
    tables = Tables(spark, store.root, input_dir)
    assert collect_sorted_rows(tables["data_values"], "data_id") == [(2,)]
    assert collect_sorted_rows(tables["load_ledger"], "attempt_id") == [(7,)]
    with pytest.raises(FileNotFoundError, match="ndw_facts"):
        Tables(spark, store.root)["ndw_facts"]


def test_reopened_tables_see_new_writes_and_preserve_overrides(spark, store):
    store.table("data_values").replace(
        create_dataframe(spark, "data_values", [make_fact(1)])
    )
    tables = Tables(spark, store.root)
    tables = tables.replacing(ndw_facts=tables["data_values"])
    store.table("data_values").replace(
        create_dataframe(spark, "data_values", [make_fact(2)])
    )
    actual_dfs = (
        tables["data_values"],
        tables.reopened()["data_values"],
        tables.reopened()["ndw_facts"],
    )
    assert [collect_sorted_rows(df, "data_id") for df in actual_dfs] == [
        [(1,)],
        [(2,)],
        [(1,)],
    ]


def test_publishing_lookup_for_one_system_preserves_other_systems(
    spark, store, tmp_path
):
    input_dir = write_tables(
        tmp_path / "inputs", data_elements=[("old", "KHIS"), ("old", "DATIM")]
    )
    store.lookup_list("data_elements", "KHIS").replace(
        create_dataframe(spark, "data_elements", [("new", "KHIS")])
    )
    elements = Tables(spark, store.root, input_dir)["data_elements"]
    assert collect_sorted_rows(elements, "data_element", "source_system") == [
        ("new", "KHIS"),
        ("old", "DATIM"),
    ]


def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def test_passing_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with passing_scratch(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (outer_df, scoped_df)
    ]
    assert [file.exists() for file in files] == [True, False]


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
