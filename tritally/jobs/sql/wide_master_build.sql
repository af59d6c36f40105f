SELECT data_id, attribute_combo, category_combo, combo_name, c.short_name AS combo_short_name, comment_text,
       created, data_element, element_name, e.short_name AS element_short_name, followup, last_updated,
       org_unit, unit_name, u.short_name AS unit_short_name, period_code, stored_by, value_text
FROM data_values
LEFT JOIN category_combos c USING (source_system, category_combo)
LEFT JOIN data_elements e USING (source_system, data_element)
LEFT JOIN org_units u USING (source_system, org_unit)
WHERE source_system = 'DATIM'
