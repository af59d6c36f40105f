"""Tests for consistency checks within a KHIS form, using synthetic forms and hand-calculated results."""

from __future__ import annotations

from tests.builders import make_fact, create_tables
from tests.compare import collect_sorted_rows
from tritally.audits.forms import find_failed_form_checks

FORM_LINES = [
    ("sound", "HV01-17", "team", "99"),
    ("sound", "HV01-17", "team", "0.1"),
    ("sound", "HV01-17", None, "0.2 pax"),
    ("sound", "hv01-26", "team", "0.3"),
    ("sound", "HV01-01", "team", "50"),
    ("untested", "HV01-17", "team", "4"),
    ("untested", "hv01-26", "team", "5"),
    ("withdrawn", "HV02-16", "team", "3"),
    ("withdrawn", "HV02-20", "team", "3"),
    ("withdrawn", "HV02-16", "team", None),
    (None, "HV01-17", "team", "7"),
]


def test_form_checks_use_latest_rows_and_treat_missing_operand_as_zero(spark):
    facts = [
        make_fact(
            data_id,
            value,
            org_unit=unit,
            data_element=code,
            attribute_combo=attribute_combo,
            period_code="2024W14",
        )
        for data_id, (unit, code, attribute_combo, value) in enumerate(FORM_LINES)
    ]
    elements = [
        (code, "KHIS", f"Form item {code}") for code in {line[1] for line in FORM_LINES}
    ]
    assert collect_sorted_rows(
        find_failed_form_checks(
            create_tables(spark, data_values=facts, data_elements=elements)
        )
    ) == [
        ("untested", "2024W14", "positive_total", 4, 5, -1),
        ("untested", "2024W14", "positive_within_tested", 4, None, 4),
        ("withdrawn", "2024W14", "maternal_total", None, 3, -3),
    ]
