SELECT data_element, period_code, decided AS outcome, coalesce(held, 0) AS rows_before,
       rows_before + CASE WHEN decided = 'completed' THEN coalesce(landed, 0) ELSE 0 END AS rows_after
FROM (
    SELECT *, CASE WHEN load_status = 'completed' THEN 'skipped_completed'
                   WHEN held > 0 THEN 'skipped_loaded' ELSE outcome END AS decided
    FROM {{analytics_unit_outcomes}}
    LEFT JOIN {{ledger_current_status}} USING (data_element, period_code)
    LEFT JOIN (SELECT data_element, period_code, count(*) AS held FROM analytics_facts GROUP BY ALL)
        USING (data_element, period_code)
    LEFT JOIN (SELECT data_element, period_code, count(*) AS landed FROM {{analytics_load}} GROUP BY ALL)
        USING (data_element, period_code)
)
