-- The raw facts labelled by `lists`, which the enclosing statement gives in the shape of dimensions_refresh.
WITH data_elements AS (
    SELECT source_system, entry_id AS data_element, entry_name AS element_name FROM lists WHERE kind = 'dataElements'
), category_combos AS (
    SELECT source_system, entry_id AS category_combo, entry_name AS combo_name
    FROM lists WHERE kind = 'categoryOptionCombos'
), org_units AS (
    SELECT source_system, entry_id AS org_unit, entry_name AS unit_name, unit_code
    FROM lists WHERE kind = 'organisationUnits'
)
SELECT * FROM {{labelled_facts}}
