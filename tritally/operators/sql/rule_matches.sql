-- Every fact of the three systems with each indicator rule that it matches, or with nulls if there is none.
WITH facts AS (
    SELECT source_system, data_id AS row_id, data_element, numerdom, program_area, hiv_status, site_code,
           period_code, value
    FROM {{labelled_facts}} WHERE source_system IN ('KHIS', 'DATIM')
    UNION ALL
    SELECT 'NDW', ndw_id, indicator_name, NULL, NULL, NULL, site_code, period_code, reported FROM ndw_facts
), matches AS (
    SELECT source_system, row_id, rule_id, indicator_label
    FROM facts f JOIN indicator_rules r USING (source_system)
    WHERE (form_codes IS NULL OR list_contains([lower(code) FOR code IN form_codes], lower(numerdom)))
      AND (periods IS NULL OR list_contains([lower(code) FOR code IN periods], lower(period_code)))
      AND (r.hiv_status IS NULL OR lower(r.hiv_status) = lower(f.hiv_status))
      AND (element_like IS NULL OR lower(data_element) LIKE lower(element_like))
      AND (program_like IS NULL OR lower(program_area) LIKE lower(program_like))
)
SELECT * FROM facts LEFT JOIN matches USING (source_system, row_id)
