SELECT source_system, data_element, count(DISTINCT row_id) AS fact_rows,
       count(DISTINCT row_id) FILTER (rules = 0) AS unmatched_rows,
       count(DISTINCT row_id) FILTER (rules > 1) AS overlapping_rows, count(DISTINCT rule_id) AS rule_count
FROM (SELECT *, count(rule_id) OVER (PARTITION BY source_system, row_id) AS rules FROM {{rule_matches}})
GROUP BY ALL
