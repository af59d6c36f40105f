-- The stored entries of the six lookup lists.
SELECT * FROM (
    SELECT source_system, 'dataElements' AS kind, data_element AS entry_id, element_name AS entry_name,
           short_name, NULL::VARCHAR AS unit_code
    FROM data_elements
    UNION ALL
    SELECT source_system, 'categoryOptionCombos', category_combo, combo_name, short_name, NULL FROM category_combos
    UNION ALL
    SELECT source_system, 'organisationUnits', org_unit, unit_name, short_name, unit_code FROM org_units
)
WHERE source_system IN ('KHIS', 'DATIM')
