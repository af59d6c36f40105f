WITH RECURSIVE steps AS (
    SELECT run_id, window_start AS step_date, window_end FROM {{run_date_windows}}
    WHERE window_start <= last_day(window_end)
    UNION ALL
    SELECT run_id, (step_date + INTERVAL 1 MONTH)::DATE, window_end FROM steps
    WHERE last_day(step_date) < last_day(window_end)
)
SELECT run_id, strftime(step_date, '%Y%m') AS period_code, step_date, step_date <= window_end AS stepped FROM steps
