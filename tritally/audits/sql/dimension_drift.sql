WITH changes AS (
    SELECT source_system, kind, entry_id,
           CASE WHEN o.entry_id IS NULL THEN 'added' WHEN n.entry_id IS NULL THEN 'removed'
                WHEN o.unit_code IS DISTINCT FROM n.unit_code THEN 'recoded'
                WHEN o.entry_name IS DISTINCT FROM n.entry_name THEN 'renamed' END AS change_kind,
           o.entry_name AS old_name, n.entry_name AS new_name, o.unit_code AS old_code, n.unit_code AS new_code
    FROM {{stored_entries}} o FULL JOIN {{dimensions_refresh}} n USING (source_system, kind, entry_id)
), uses AS (
    SELECT source_system, unnest(['dataElements', 'categoryOptionCombos', 'organisationUnits']) AS kind,
           unnest([data_element, category_combo, org_unit]) AS entry_id, data_id
    FROM data_values
)
SELECT changes.*, count(data_id) AS fact_rows
FROM changes LEFT JOIN uses USING (source_system, kind, entry_id)
WHERE change_kind IS NOT NULL
GROUP BY ALL
