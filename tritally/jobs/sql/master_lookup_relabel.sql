WITH lists AS (SELECT * FROM {{dimensions_refresh}}), earlier AS (SELECT * FROM {{labelled_facts}})
SELECT source_system, data_id,
       concat_ws(',', CASE WHEN n.combo_name IS DISTINCT FROM e.combo_name THEN 'combo' END,
                 CASE WHEN n.element_name IS DISTINCT FROM e.element_name THEN 'element' END,
                 CASE WHEN n.unit_name IS DISTINCT FROM e.unit_name OR n.site_code IS DISTINCT FROM e.site_code
                      THEN 'unit' END) AS changed_lookups,
       e.site_code AS old_site_code, n.* EXCLUDE (source_system, data_id, value)
FROM {{facts_labelled_by_lists}} n JOIN earlier e USING (source_system, data_id)
WHERE source_system IN ('KHIS', 'DATIM') AND changed_lookups <> ''
