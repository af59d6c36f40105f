SELECT data_element, period_code, attempt_id, load_status, updated_at, count(*) OVER unit AS attempts,
       count(*) FILTER (load_status = 'failed') OVER unit AS failures
FROM load_ledger WHERE data_element IS NOT NULL AND period_code IS NOT NULL
WINDOW unit AS (PARTITION BY data_element, period_code)
QUALIFY attempt_id = max(attempt_id) OVER unit
