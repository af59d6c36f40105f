"""Explicit schemas and keys for the stored tables. The library never uses schema inference."""

from __future__ import annotations

SCHEMAS = {
    "data_values": """
        data_id bigint, source_system string, data_element string, org_unit string, period_code string,
        category_combo string, attribute_combo string, value_text string, stored_by string,
        created timestamp_ntz, last_updated timestamp_ntz, followup boolean, comment_text string""",
    "data_elements": "data_element string, source_system string, element_name string, short_name string",
    "category_combos": "category_combo string, source_system string, combo_name string, short_name string",
    "org_units": """
        org_unit string, source_system string, unit_name string, short_name string, unit_code string""",
    "ndw_facts": """
        ndw_id bigint, site_code string, facility_name string, county_name string, period_code string,
        report_month string, report_year string, reported int, program_name string, indicator_name string""",
    "analytics_facts": """
        fact_id bigint, county_name string, sub_county_name string, ward_name string, facility_name string,
        org_unit string, site_code string, data_element string, start_date date, end_date date,
        period_code string, reported int, element_name string, element_code string, program_area string,
        dataset string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "element_catalog": """
        row_no bigint, data_element string, element_name string, element_code string, program_area string,
        dataset string""",
    "load_ledger": """
        attempt_id bigint, data_element string, period_code string, load_status string,
        updated_at timestamp_ntz""",
    "load_runs": """
        run_id bigint, submitted_on date, start_date date, end_date date, last_n_months int,
        program_area string, dataset string, row_limit int, resume_flag boolean, update_flag boolean""",
    "indicator_rules": """
        rule_id bigint, source_system string, indicator_label string, form_codes array<string>,
        element_like string, program_like string, hiv_status string, periods array<string>""",
    "api_responses": """
        response_id bigint, request_id bigint, page_no int, feed string, source_system string,
        subject string, area_unit string, period_code string, start_date date, end_date date, page_size int,
        fetched_at timestamp_ntz, elapsed_ms int, http_status int, error_text string, body string""",
}

# The grain of a raw fact is one disaggregation per element, org unit and period. Tables that use the short key
# hold a single row for all disaggregations of an element.
SHORT_FACT_KEY = ("source_system", "data_element", "org_unit", "period_code")
DISAGGREGATION_COLUMNS = ("category_combo", "attribute_combo")
FACT_KEY = (*SHORT_FACT_KEY, *DISAGGREGATION_COLUMNS)
FACT_PAYLOAD = (
    "value_text",
    "stored_by",
    "created",
    "last_updated",
    "followup",
    "comment_text",
)

# Maximum lengths, in characters, of a raw fact's text columns in a relational database.
FACT_LENGTH_LIMITS = {
    "period_code": 50,
    **dict.fromkeys(
        (
            "data_element",
            "org_unit",
            *DISAGGREGATION_COLUMNS,
            "value_text",
            "stored_by",
        ),
        255,
    ),
}

# The analytics loader's unit of work is one element and month; a facility has one current value per unit.
ELEMENT_PERIOD_KEY = ("data_element", "period_code")
FACILITY_ELEMENT_PERIOD_KEY = ("org_unit", *ELEMENT_PERIOD_KEY)

# Administrative area hierarchy, from coarsest to finest.
AREA_COLUMNS = ("county_name", "sub_county_name", "ward_name")


def get_column_names(table: str) -> list[str]:
    """Return the column names of a stored table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]
