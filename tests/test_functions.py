"""Tests for column expressions on edge-case string inputs."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import evaluate_expression, session_settings
from tritally.functions import labels, periods
from tritally.functions.bodies import is_json_object, parse_json_array
from tritally.functions.values import (
    parse_leading_number,
    strip_whitespace,
    value_class,
    parse_local_timestamp,
    parse_integer,
)
from tritally.presets import FISCAL_QUARTERS, fiscal_year_quarters


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_leading_number_extracts_numeric_prefix(spark, ansi):
    expected = {
        "7": 7,
        " 7 ": 7,
        "3.5": 3.5,
        ".25": 0.25,
        "7.": 7,
        "1e2": 100,
        "1e": 1,
        "-2": -2,
        "12abc": 12,
    }
    expected |= {
        "1,200": 1,
        "5d": 5,
        "0x10": 0,
        "true": 0,
        "NaN": 0,
        "Infinity": 0,
        "１２": 0,
        "": 0,
        None: None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(
            spark,
            parse_leading_number("text"),
            expected | {"4294967297": 4294967297, "\n8": 8, "\u00a08": 0},
        )


def test_value_classes(spark):
    expected = {
        None: "missing",
        "007": "plain",
        "7\n": "numeric",
        " 4e1 ": "numeric",
        "1e": "prefix",
    }
    assert_evaluates_to(
        spark,
        value_class("text"),
        expected | {"12 pax": "prefix", "": "no_number", "１": "no_number"},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_int32_values(spark, ansi):
    expected = {"79": 79, " 79 ": 79, "0": 0, "+3": 3, "-2147483648": -(2**31)}
    invalid_inputs = ["", "79.0", "2147483648", "\t1", "1\n", "1 2", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(
            spark, parse_integer("text"), expected | dict.fromkeys(invalid_inputs)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_local_timestamp_preserves_wall_clock_time(spark, zone):
    local_time = datetime(2024, 3, 10, 2, 30, 12, 345000)
    expected = {
        f"2024-03-10T02:30:12.345{offset}": local_time
        for offset in ("", "Z", "+0300", "-05:00")
    }
    invalid_inputs = [
        "",
        "soon",
        "2024-02-30T09:00:00",
        "2024-03-10T24:00:00",
        "2024-03-10",
        "0000-01-01T00:00:00",
        None,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_evaluates_to(
            spark,
            parse_local_timestamp("text"),
            expected | dict.fromkeys(invalid_inputs),
        )


def test_strip_whitespace_trims_only_leading_and_trailing_unicode_whitespace(spark):
    spaced_text = "a" + " " * 200_000 + "b"
    assert_evaluates_to(
        spark,
        strip_whitespace("text"),
        {
            "\u00a01\r\n": "1",
            "\t\u3000": "",
            f" {spaced_text} ": spaced_text,
            None: None,
        },
    )


def test_parse_combo_name_fills_missing_parts_with_last_part(spark):
    expected = {
        "15-19, Female, Positive": ("15-19", " Female", " Positive"),
        "20-24, Female, New, Positive": ("20-24", " Female", " Positive"),
        "25-29, Male": ("25-29", " Male", " Male"),
        "default": ("default", "default", "default"),
        None: (None, None, None),
    }
    assert_evaluates_to(
        spark, F.struct(*labels.parse_combo_name("text").values()), expected
    )


def test_parses_datim_element_names(spark):
    expected = {
        "HTS_TST (N, DSD, Index/Age): HTS Received Results": (
            ("HTS_TST ", " DSD", "N", "Index/Age): HTS Received Results", "Index")
        ),
        "TX_PVLS (D, DSD, Age/Sex): Tested": (
            "TX_PVLS ",
            " DSD",
            "D",
            "Age/Sex): Tested",
            None,
        ),
        "PMTCT_ART (N, TA): On ART (total)": (
            (
                "PMTCT_ART ",
                " TA): On ART (total)",
                "total)",
                "TA): On ART (total)",
                None,
            )
        ),
    }
    assert_evaluates_to(
        spark,
        F.struct(*labels.parse_element_name("text", F.lit("DATIM")).values()),
        expected,
    )


def test_khis_form_code_is_text_after_last_space(spark):
    form_code = labels.parse_element_name("text", F.lit("KHIS"))["numerdom"]
    assert_evaluates_to(
        spark,
        form_code,
        {
            "Form item HV01-17": "HV01-17",
            "Form item HV01-17 ": "",
            "HV01-17": "HV01-17",
        },
    )


def test_normalizes_site_codes_and_area_names(spark):
    expected_codes = {
        "Keipsl 10001 ": "10001",
        "KEIPSL10001": "KEIPSL10001",
        "Keipsl007\t": "007\t",
        None: None,
    }
    assert_evaluates_to(spark, labels.site_code("text"), expected_codes)
    assert_evaluates_to(
        spark,
        labels.strip_area_level("text", " Ward"),
        {"East Ward": "East", "North Warden Ward": "Northen"},
    )


def test_patterns_have_no_escape_character(spark):
    assert_evaluates_to(
        spark,
        labels.matches_pattern("text", F.lit("a\\_%")),
        {"A\\bc": True, "a_": False, "a\\": False},
    )


def test_period_end_returns_date_only_for_valid_periods(spark):
    expected = {
        "202402": date(2024, 2, 29),
        "202312": date(2023, 12, 31),
        "2024Q3": date(2024, 9, 30),
    }
    invalid_periods = [
        "202413",
        "202400",
        "2024Q5",
        "2024q1",
        "202402\n",
        "2024",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, periods.period_end("text"), expected | dict.fromkeys(invalid_periods)
    )


def test_month_arithmetic_rolls_over_year_boundary(spark):
    assert_evaluates_to(
        spark,
        periods.month_code(periods.month_number("text") + 1),
        {"202312": "202401", "000101": "000102"},
    )


def test_fiscal_year_starts_in_october(spark):
    assert_evaluates_to(
        spark,
        periods.fiscal_year(periods.month_number("text")),
        {"202309": 2023, "202310": 2024},
    )
    assert_evaluates_to(
        spark,
        periods.fiscal_quarter_code(periods.quarter_number("text")),
        {"2030Q4": "2031Q1", "x": None},
    )
    expected_quarters = {
        "2023Q4": "2024Q1",
        "2024Q2": "2024Q3",
        "2024Q4": "N/A",
        "202406": "N/A",
        None: "N/A",
    }
    assert_evaluates_to(spark, periods.lookup_fiscal_quarter("text"), expected_quarters)
    assert fiscal_year_quarters(2024) == FISCAL_QUARTERS


def test_is_json_object_requires_exactly_one_valid_object(spark):
    valid_bodies = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # These bodies are intentionally malformed.
    malformed_bodies = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1}}',
        '{"a": [1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    non_object_bodies = ["[{}]", "null", "5", "", "<html>", None]
    assert_evaluates_to(
        spark,
        is_json_object("text"),
        dict.fromkeys(valid_bodies, True)
        | dict.fromkeys(malformed_bodies + non_object_bodies, False),
    )


@given(
    st.recursive(
        st.none() | st.integers() | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
)
def test_is_json_object_rejects_truncated_bodies(spark, value):
    body = json.dumps({"rows": value, "more": {"x": "}"}})
    prefixes = [body[:length] for length in range(len(body) + 1)]
    assert evaluate_expression(spark, is_json_object("text"), prefixes) == [
        prefix == body for prefix in prefixes
    ]


def test_parse_json_array_nulls_only_malformed_elements(spark):
    expected = {
        '{"rows": [["a"], 5, null, ["b", 1]]}': [["a"], None, None, ["b", "1"]],
        '{"rows": 5}': None,
    }
    assert_evaluates_to(
        spark,
        parse_json_array("text", "rows", "array<string>"),
        expected | {"{}": None, '{"rows": []}': []},
    )
