SELECT rule_id, source_system, indicator_label, site_code, period_code, count(*) AS fact_rows, sum(value) AS total
FROM {{rule_matches}} WHERE rule_id IS NOT NULL
GROUP BY ALL
