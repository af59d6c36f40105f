WITH changes AS (
    SELECT min(place) AS data_id, source_system, data_element, org_unit, period_code, category_combo,
           attribute_combo, CASE WHEN count(d.data_id) = 0 THEN 'insert' ELSE 'update' END AS change_kind,
           last(d.value_text ORDER BY place) FILTER (d.data_id IS NOT NULL) AS old_value_text,
           last(d.value_text ORDER BY place) AS value_text
    FROM {{deliveries}} d
    GROUP BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
), labelled AS (
    WITH data_values AS (SELECT * FROM changes) SELECT * FROM {{labelled_facts}}
)
SELECT c.* EXCLUDE (data_id), site_code, program_area, numerdom, hiv_status, fiscal_quarter
FROM changes c JOIN labelled l ON c.data_id = l.data_id
WHERE c.source_system IN ('KHIS', 'DATIM')
  AND (change_kind = 'insert' OR old_value_text IS DISTINCT FROM c.value_text)
