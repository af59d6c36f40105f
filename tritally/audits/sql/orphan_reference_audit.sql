WITH facts AS {{valued_facts}}
SELECT source_system, field_name, missing_id, count(*) AS fact_rows, min(data_id) AS first_data_id,
       sum(value) AS total
FROM (
    SELECT *, 'data_element' AS field_name, data_element AS missing_id
    FROM facts ANTI JOIN data_elements USING (source_system, data_element)
    UNION ALL
    SELECT *, 'category_combo', category_combo
    FROM facts ANTI JOIN category_combos USING (source_system, category_combo)
    UNION ALL
    SELECT *, 'org_unit', org_unit FROM facts ANTI JOIN org_units USING (source_system, org_unit)
)
GROUP BY ALL
