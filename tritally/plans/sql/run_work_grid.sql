SELECT run_id, period_code, row_no, data_element,
       CASE WHEN resume_flag AND load_status = 'completed' THEN 'skipped_completed'
            WHEN update_flag AND has_facts THEN 'skipped_loaded'
            WHEN s.dataset = 'Ver.2023' AND period_code > '202402' THEN 'gated'
            ELSE 'fetch' END AS decision
FROM {{run_months}}
JOIN {{run_catalog_selection}} s USING (run_id)
JOIN load_runs USING (run_id)
LEFT JOIN {{ledger_current_status}} USING (data_element, period_code)
LEFT JOIN (SELECT DISTINCT data_element, period_code, true AS has_facts FROM analytics_facts)
    USING (data_element, period_code)
WHERE stepped AND data_element IS NOT NULL
