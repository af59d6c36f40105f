"""Parsing of the fields that source systems encode in element, category combo and org unit names.

A combo name looks like `15-24, Female, Positive`. A DATIM element name has the format
`PROGRAM (N or D, support, Modality/Age/Sex): description`, and a KHIS element name ends in a form code such as
`HV01-17`. Parsed fields are not trimmed unless noted, because indicator rules include the spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column
from tritally.presets import KHIS, SITE_CODE_PREFIX

# An element is a testing modality if its description contains this substring.
_MODALITY_MARKER = "received results"


def _before_first(text: ColumnOrName, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)


def _after_last(text: ColumnOrName, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, -1)


def _split_part(text: ColumnOrName, position: int) -> Column:
    """Return the comma-separated field at the 1-based `position`, or the last field if there are too few."""
    return _after_last(F.substring_index(text, ",", position), ",")


def parse_combo_name(combo_name: ColumnOrName) -> dict[str, Column]:
    """Parse a category combo name into age group, sex and HIV status."""
    return {
        "age_group": _split_part(combo_name, 1),
        "sex": _split_part(combo_name, 2),
        "hiv_status": _after_last(combo_name, ","),
    }


def parse_element_name(
    element_name: ColumnOrName, source_system: ColumnOrName
) -> dict[str, Column]:
    """Parse an element name into fields. `numerdom` is the form code for KHIS and the N or D flag otherwise."""
    disaggregation = F.trim(_split_part(element_name, 3))
    is_modality = F.lower(_after_last(element_name, ":")).contains(_MODALITY_MARKER)
    form_code = _after_last(element_name, " ")
    numerator_flag = _split_part(_after_last(element_name, "("), 1)
    return {
        "program_area": _before_first(element_name, "("),
        "service_del": _split_part(element_name, 2),
        "numerdom": F.when(as_column(source_system) == KHIS, form_code).otherwise(
            numerator_flag
        ),
        "disaggregation": disaggregation,
        "modality": F.when(is_modality, F.trim(_before_first(disaggregation, "/"))),
    }


def site_code(unit_code: ColumnOrName, prefix: str = SITE_CODE_PREFIX) -> Column:
    """Extract the site code, the join key across the three systems, as a string to preserve leading zeros."""
    return F.trim(F.replace(unit_code, F.lit(prefix), F.lit("")))


def is_placeholder_code(code: ColumnOrName) -> Column:
    """Return whether a site code is empty or all zeros, and therefore does not identify a site."""
    return ~as_column(code).rlike("[^0]")


def strip_area_level(name: ColumnOrName, level_label: str) -> Column:
    """Remove every occurrence of an administrative level label, such as `' County'`, from an area name."""
    return F.replace(name, F.lit(level_label), F.lit(""))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase ASCII letters and digits for comparison."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))


def matches_pattern(text: ColumnOrName, pattern: Column) -> Column:
    """Return whether the text matches a case-insensitive SQL LIKE pattern, treating backslashes as literals."""
    return F.ilike(text, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))
