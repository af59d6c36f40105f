SELECT run_id,
       CASE WHEN row_limit < 0 THEN 'negative_limit'
            WHEN last_n_months <> 0 OR (start_date IS NOT NULL AND end_date IS NOT NULL) THEN 'accepted'
            ELSE 'no_dates' END AS verdict,
       CASE WHEN verdict <> 'accepted' THEN NULL
            WHEN last_n_months <> 0 THEN (date_trunc('month', submitted_on) - to_months(last_n_months - 1))::DATE
            ELSE start_date END AS window_start,
       CASE WHEN verdict <> 'accepted' THEN NULL
            WHEN last_n_months <> 0 THEN last_day(submitted_on) ELSE end_date END AS window_end
FROM load_runs
