-- Each facility's last loaded row per element and month.
SELECT * FROM analytics_facts
QUALIFY row_number() OVER (PARTITION BY org_unit, data_element, period_code ORDER BY fact_id DESC) = 1
