SELECT site_code, indicator_name, period_code,
       CASE WHEN count(ndw_id) = 0 THEN 'added' WHEN count(response_id) = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       count(ndw_id) AS old_rows, count(response_id) AS new_rows,
       (sum(reported) FILTER (ndw_id IS NOT NULL))::BIGINT AS old_total,
       (sum(reported) FILTER (ndw_id IS NULL))::BIGINT AS new_total
FROM (SELECT * FROM ndw_facts UNION ALL BY NAME SELECT * FROM {{ndw_extract_load}})
GROUP BY site_code, indicator_name, period_code
HAVING old_rows <> new_rows OR old_total IS DISTINCT FROM new_total
