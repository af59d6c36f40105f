"""Test the concordance report and its export on a small dataset with hand-computed results."""

from __future__ import annotations

import csv
from collections import Counter

import pytest

from tests.builders import make_fact, create_tables
from tests.compare import assert_rows_equal, collect_sorted_rows
from tritally import Tables
from tritally.jobs.export import export_indicator_rows
from tritally.operators.concordance import build_concordance_report
from tritally.operators.master import MASTER_COLUMNS
from tritally.presets import restrict_rules_to_quarter
from tritally.schemas import get_column_names
from tritally.sinks.formats import CSV

KHIS_FACTS = [
    ("10001", "HV01-17", "202404", "12"),
    ("10001", "HV01-25", "202301", "8"),
    ("10001", "HV03-028", "202406", "8"),
    ("10001", "HV03-028", "202405", "99"),
    ("10001", "HV02-20", "202406", "99"),
    ("10002", "HV02-39", "202406", "3abc"),
    ("no code", "HV01-17", "202406", "99"),
]
DATIM_FACTS = [
    ("10001", "tests", "positive", "2024Q2", "18"),
    ("10001", "tests", "unspaced", "2024Q2", "99"),
    ("10001", "Hyvw9VnZ2ch", "positive", "2024Q2", "4"),
    ("10001", "Hyvw9VnZ2ch", "positive", "2024Q1", "99"),
    ("10003", "mothers", "positive", "2024Q2", "6"),
    ("10003", "both-Hyvw9VnZ2ch", "positive", "2024Q2", "1"),
]
WAREHOUSE_FACTS = [
    ("10001", "HTSTSTPOS", "202404", 10),
    ("10001", "htststpos", "202406", 15),
    ("10001", "HTSTSTPOS", "202407", 99),
    ("10001", "TXCURR", "202406", 8),
    ("10004", "TXCURR", "202406", None),
]
EXPECTED_REPORT = [
    ("HTS_TST_POS", "10001", 18, 20, 25, 90, 125),
    ("Infant Profilaxis", "10002", 0, 3, 0, 0, 0),
    ("MAT_HAART", "10003", 7, 0, 0, 0, 0),
    ("TX_CURR", "10001", 4, 8, 8, 50, 100),
    ("TX_CURR", "10003", 1, 0, 0, 0, 0),
    ("TX_CURR", "10004", 0, 0, 0, 0, 0),
]


def make_warehouse_rows(facts: list[tuple]) -> list[dict]:
    columns = ("site_code", "indicator_name", "period_code", "reported")
    return [dict(zip(columns, row), ndw_id=ndw_id) for ndw_id, row in enumerate(facts)]


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    khis_rows = [
        make_fact(data_id, value, org_unit=unit, data_element=code, period_code=period)
        for data_id, (unit, code, period, value) in enumerate(KHIS_FACTS)
    ]
    datim_rows = [
        make_fact(
            data_id,
            value,
            org_unit=unit,
            data_element=element,
            category_combo=combo,
            period_code=period,
        )
        | {"source_system": "DATIM"}
        for data_id, (unit, element, combo, period, value) in enumerate(
            DATIM_FACTS, start=100
        )
    ]
    return create_tables(
        spark,
        data_values=khis_rows + datim_rows,
        data_elements=[
            *(
                (code, "KHIS", f"Form item {code}")
                for code in {row[1] for row in KHIS_FACTS}
            ),
            (
                "tests",
                "DATIM",
                "HTS_TST (N, DSD, Index/Age/Sex/Result): HTS received results",
            ),
            ("mothers", "DATIM", "PMTCT_ART (N, TA): On ART (total)"),
            ("both-Hyvw9VnZ2ch", "DATIM", "PMTCT-ART (N, TA): Meets two rules"),
        ],
        category_combos=[
            ("positive", "DATIM", "15-19, Female, Positive"),
            ("unspaced", "DATIM", "15,F,Positive"),
        ],
        org_units=[
            *((code, "KHIS", "Clinic", None, code) for code in ("10001", "10002")),
            *(
                (code, "DATIM", "CLINIC", None, f"Keipsl {code}")
                for code in ("10001", "10003")
            ),
        ],
        ndw_facts=make_warehouse_rows(WAREHOUSE_FACTS),
    )


def test_all_rules_can_be_restricted_to_one_quarter(tables):
    quarterly_report = collect_sorted_rows(
        build_concordance_report(tables, restrict_rules_to_quarter(2024, 2))
    )
    assert_rows_equal(
        quarterly_report[:1],
        [("HTS_TST_POS", "10001", 18.0, 12.0, 25.0, 150.0, 25 / 12 * 100)],
    )
    assert quarterly_report[1:] == EXPECTED_REPORT[1:]


def test_export_contains_each_fact_once_per_rule(tables, store):
    export_indicator_rows(tables, store)
    exported = export_indicator_rows(tables, store, file_format=CSV)

    assert (
        exported["KHIS"].columns
        == exported["DATIM"].columns
        == [*MASTER_COLUMNS, "indicator"]
    )
    assert exported["NDW"].columns == get_column_names("ndw_facts")
    assert Counter(row.indicator for row in exported["KHIS"].collect()) == Counter(
        {"HTS_TST_POS": 3, "TX_CURR": 1, "Infant Profilaxis": 1}
    )
    assert collect_sorted_rows(
        exported["DATIM"], "data_id", "indicator", "program_area", "hiv_status"
    ) == [
        (100, "HTS_TST_POS", "HTS_TST ", " Positive"),
        (102, "TX_CURR", None, " Positive"),
        (104, "PMTCT_ART(MAT HAART)", "PMTCT_ART ", " Positive"),
        (105, "PMTCT_ART(MAT HAART)", "PMTCT-ART ", " Positive"),
        (105, "TX_CURR", "PMTCT-ART ", " Positive"),
    ]
    assert collect_sorted_rows(exported["NDW"], "ndw_id") == [(0,), (1,), (3,), (4,)]
