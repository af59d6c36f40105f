"""Tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

import json

import pytest

from tests.builders import entry, make_fact, make_value_set_response, write_tables
from tests.compare import collect_sorted_rows
from tritally import Tables
from tritally.cli import main


@pytest.fixture
def run(spark, store, small_data, capsys):
    def run_command(*args: str, with_input: bool = True) -> str:
        main(
            [
                *args,
                "--store",
                store.root,
                *(["--input", small_data] if with_input else []),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_load_analytics_uses_imported_catalog(run, spark, store, small_data, tmp_path):
    element = (
        Tables(spark, small_data)["element_catalog"]
        .orderBy("row_no")
        .first()
        .data_element
    )
    catalog_path = tmp_path / "sheet.csv"
    catalog_path.write_text(
        f"Row,KHIS UID,Data Element Name,Data Element Code,Program Area,Dataset\n1,{element},Mine,,Own,\n"
    )
    run("import-catalog", str(catalog_path))
    assert "completed" in run("load-analytics", "--program-area", "Own")
    run("compact-analytics")
    loaded_df = store.table("analytics_facts").read().where("response_id IS NOT NULL")
    assert set(collect_sorted_rows(loaded_df, "data_element", "element_name")) == {
        (element, "Mine")
    }


def test_loads_files_into_empty_store(run, store, tmp_path):
    (tmp_path / "bodies").mkdir()
    (tmp_path / "bodies" / "one.json").write_text(
        json.dumps({"dataValues": [entry("4")]})
    )
    run(
        "load-data-values",
        "--source",
        "DATIM",
        "--files",
        str(tmp_path / "bodies"),
        with_input=False,
    )
    assert collect_sorted_rows(
        store.table("data_values").read(), "data_id", "source_system", "value_text"
    ) == [(1, "DATIM", "4")]

    run("query", "rule_coverage_audit")
    raw_elements_df = (
        store.table("queries/rule_coverage_audit")
        .read()
        .where("source_system != 'NDW'")
    )
    assert collect_sorted_rows(raw_elements_df, "data_element", "fact_rows") == [
        ("positives", 1)
    ]


def test_fetch_records_failures_for_source_without_endpoint(run, store, tmp_path):
    settings_path = tmp_path / "feeds.toml"
    # The fake KHIS host is never called because only the warehouse (NDW) feed is requested.
    settings_path.write_text(
        'indicators = ["TXNEW"]\n[endpoints.KHIS]\nbase_url = "https://khis.invalid"\ncredentials = ["A", "B"]\n'
    )
    assert "gave_up" in run(
        "fetch",
        "--settings",
        str(settings_path),
        "--feeds",
        "extract",
        "--last-n-months",
        "2",
    )
    responses_df = store.table("api_responses").read()
    assert (
        collect_sorted_rows(responses_df, "subject", "calls", "error_text")
        == [("TXNEW", 1, "no endpoint for NDW")] * 2
    )


def test_usage_errors_exit_with_clear_message(run, tmp_path):
    with pytest.raises(SystemExit, match="No table 'data_values'"):
        run("report", with_input=False)
    with pytest.raises(SystemExit, match="No load_ledger.parquet"):
        run("stream", "ledger", "--landing", str(tmp_path))
    with pytest.raises(SystemExit, match="both a start and an end date"):
        run("load-analytics", "--start-date", "2024-01-01")


@pytest.fixture
def corrected_inputs(tmp_path) -> str:
    """Write input tables with a stored count of 5 and a response that corrects it to 8."""
    return write_tables(
        tmp_path / "inputs",
        data_values=[make_fact(1, "5")],
        data_elements=[("positives", "KHIS", "Positive HV01-17")],
        org_units=[("hill", "KHIS", None, None, "10001")],
        indicator_rules=[
            {"rule_id": 1, "source_system": "KHIS", "indicator_label": "Own"}
        ],
        api_responses=[make_value_set_response(1, entry("8"))],
    )
