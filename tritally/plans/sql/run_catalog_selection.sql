SELECT run_id, row_no, (row_number() OVER (PARTITION BY run_id ORDER BY row_no))::INT AS pick_no,
       data_element, c.dataset
FROM load_runs r
JOIN {{run_date_windows}} USING (run_id)
JOIN element_catalog c ON (r.program_area = 'all' OR r.program_area = c.program_area)
                      AND (coalesce(r.dataset, '') = '' OR r.dataset = c.dataset)
WHERE verdict = 'accepted'
QUALIFY coalesce(row_limit, 0) = 0 OR pick_no <= row_limit
