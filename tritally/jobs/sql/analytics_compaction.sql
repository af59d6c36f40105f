SELECT org_unit, data_element, period_code, fact_id, site_code, reported, updated_at,
       count(*) OVER same_key AS copies, count(DISTINCT [reported]) OVER same_key > 1 AS conflicting
FROM analytics_facts
WINDOW same_key AS (PARTITION BY org_unit, data_element, period_code)
QUALIFY fact_id = max(fact_id) OVER same_key
