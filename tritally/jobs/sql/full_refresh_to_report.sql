WITH loaded_facts AS {{data_values_load}},
loaded_lists AS {{dimensions_refresh}},
loaded_extracts AS {{ndw_extract_load}}
SELECT * FROM (
    WITH data_values AS (SELECT * FROM loaded_facts),
    ndw_facts AS (SELECT *, response_id AS ndw_id FROM loaded_extracts),
    data_elements AS (
        SELECT source_system, entry_id AS data_element, entry_name AS element_name
        FROM loaded_lists WHERE kind = 'dataElements'),
    category_combos AS (
        SELECT source_system, entry_id AS category_combo, entry_name AS combo_name
        FROM loaded_lists WHERE kind = 'categoryOptionCombos'),
    org_units AS (
        SELECT source_system, entry_id AS org_unit, entry_name AS unit_name, unit_code
        FROM loaded_lists WHERE kind = 'organisationUnits')
    SELECT * FROM {{concordance_report}}
)
