"""Tests for catalog CSV import and JDBC tables, using an in-process Derby database."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.builders import create_dataframe, session_settings
from tests.compare import collect_sorted_rows
from tritally.jobs.transfer import (
    get_configured_database,
    transfer_table,
    get_database_or_in_memory,
)
from tritally.sources.catalog import read_catalog

HEADER = "Row,KHIS UID,Data Element Name,Data Element Code,Program Area,Dataset\n"


def test_read_catalog_parses_spreadsheet_csv_export(spark, tmp_path):
    lines = [
        "\ufeffDataset ;Notes;\tProgram Area;Data Element Code; Data Element Name\u00a0;KHIS UID;Row",
        'Ver.2024;x; Testing ;"";"Slips; ""blue""\nsecond line – café";b;10',
        ';"ends\r";5" disk;"x\r\ny\r";Heading;;9',
        "#old;;;C\\;;b;100",
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(
        read_catalog(spark, str(tmp_path / "sheet.csv"), separator=";")
    ) == [
        (9, 1, None, "Heading", "x\r\ny\r", '5" disk', None),
        (
            10,
            2,
            "b",
            'Slips; "blue"\nsecond line – café',
            None,
            " Testing ",
            "Ver.2024",
        ),
        (100, 3, "b", None, "C\\", None, "#old"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_catalog_accepts_lf_crlf_and_cr_line_endings(spark, tmp_path, line_end):
    lines = [HEADER.rstrip(), '2,b,"two\nlines",,,new', "1,a,,,,old", ""]
    (tmp_path / "sheet.csv").write_bytes(line_end.join(lines).encode())
    catalog_df = read_catalog(spark, str(tmp_path))
    assert collect_sorted_rows(catalog_df, "ordinal", "element_name", "dataset") == [
        (1, None, "old"),
        (2, "two\nlines", "new"),
    ]


def test_read_catalog_without_row_numbers_requires_line_order(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        HEADER.removeprefix("Row,") + 'z,"two\nlines",,,\n,Heading,,,\na,,,,\n'
    )
    catalog_df = read_catalog(spark, str(tmp_path), in_line_order=True)
    assert collect_sorted_rows(catalog_df, "row_no", "ordinal", "data_element") == [
        (1, 1, "z"),
        (2, 2, None),
        (3, 3, "a"),
    ]
    with pytest.raises(ValueError, match="Row"):
        read_catalog(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text",
    ["", HEADER.replace("Dataset", "dataset"), HEADER.replace("Row", "Row, Dataset")],
)
def test_read_catalog_rejects_missing_or_duplicate_headers(spark, tmp_path, text):
    (tmp_path / "sheet.csv").write_text(text)
    with pytest.raises(ValueError, match="Dataset"):
        read_catalog(spark, str(tmp_path))


@pytest.mark.parametrize("line", ["first,a,,,,\n", "1,a,too,many,cells,in,it\n"])
def test_read_catalog_fails_on_malformed_row(spark, tmp_path, line):
    (tmp_path / "sheet.csv").write_text(HEADER + line)
    with pytest.raises(Exception, match="no whole number|does not fit"):
        read_catalog(spark, str(tmp_path))


@pytest.fixture(scope="module")
def rows(spark):
    names = [None, "", " padded ", "é😀", "it's", "x" * 40_000]
    return create_dataframe(
        spark,
        "row_id bigint, name string",
        [(None, "no id"), *zip([-(2**40), 0, 1, 2, 7, 2**50], names)],
    )


@pytest.mark.parametrize("connections", [1, 5])
def test_transfer_table_round_trips_and_is_idempotent(spark, rows, connections):
    database = replace(get_database_or_in_memory(spark), connections=connections)
    transfer_table(rows, database, "names", "row_id")
    copied_df = transfer_table(rows, database, "names", "row_id")
    assert collect_sorted_rows(copied_df) == collect_sorted_rows(rows)
    assert copied_df.rdd.getNumPartitions() == connections


def test_append_and_read_query(spark, rows):
    database = get_database_or_in_memory(spark)
    database.append("names", rows)
    database.append("names", rows)
    count_query = 'SELECT "row_id", COUNT(*) AS "copies" FROM names WHERE "row_id" BETWEEN 1 AND 7 GROUP BY "row_id"'
    assert collect_sorted_rows(database.read_query(spark, count_query, "row_id")) == [
        (1, 2),
        (2, 2),
        (7, 2),
    ]
    with pytest.raises(Exception, match="other"):
        database.append("names", rows.withColumnRenamed("name", "other"))


def test_upsert_and_partitioned_read_support_string_and_null_keys(spark):
    schema = "unit string, combo string, n int"
    database = get_database_or_in_memory(spark)
    initial_rows = [
        ("A1", None, 1),
        ("A1", "x", 2),
        ("z9", "x", 3),
        ("", "x", 4),
        (None, "x", 5),
    ]
    database.upsert(
        "facts", create_dataframe(spark, schema, initial_rows), ["unit", "combo"]
    )
    database.upsert(
        "facts",
        create_dataframe(spark, schema, [("A1", None, 6), ("é", "x", 7)]),
        ["unit", "combo"],
    )
    result_df = database.read_table(spark, "facts", "unit")
    assert collect_sorted_rows(result_df, "n") == [(n,) for n in range(2, 8)]
    assert result_df.rdd.getNumPartitions() == database.connections


def test_database_uses_session_config_and_omits_secrets_from_repr(spark):
    with pytest.raises(ValueError, match="spark.tritally.database.url"):
        get_configured_database(spark)
    # The URL and password are fake; no connection is made.
    settings = {"url": "jdbc:mysql://db.invalid/counts", "password": "made-up-secret"}
    with session_settings(
        spark,
        {f"spark.tritally.database.{name}": value for name, value in settings.items()},
    ):
        database = get_database_or_in_memory(spark)
    assert (database.url, database.options) == (
        settings["url"],
        {"password": "made-up-secret"},
    )
    assert "made-up-secret" not in repr(database)
