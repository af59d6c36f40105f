SELECT data_element, period_code, max(l.attempt_id) AS attempt_id,
       last(l.load_status ORDER BY l.attempt_id) AS load_status, last_completed_id,
       count(*) FILTER (l.load_status = 'failed' AND coalesce(l.attempt_id > last_completed_id, true)) AS open_failures
FROM (
    SELECT *, max(attempt_id) FILTER (load_status = 'completed') OVER (PARTITION BY data_element, period_code)
              AS last_completed_id
    FROM load_ledger WHERE data_element IS NOT NULL AND period_code IS NOT NULL
) l
GROUP BY data_element, period_code, last_completed_id
