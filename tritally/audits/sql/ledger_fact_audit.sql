SELECT data_element, period_code, load_status, coalesce(f.fact_rows, 0) AS fact_rows,
       coalesce(f.fact_rows - facilities, 0) AS surplus_rows,
       CASE WHEN f.fact_rows IS NULL THEN if(load_status = 'completed', 'completed_empty', 'pending')
            WHEN load_status = 'completed' THEN if(surplus_rows > 0, 'loaded_twice', 'ok')
            ELSE 'unrecorded' END AS finding
FROM {{ledger_current_status}} FULL JOIN {{latest_load_times}} f USING (data_element, period_code)
