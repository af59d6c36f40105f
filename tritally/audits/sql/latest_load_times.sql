SELECT data_element, period_code, max(updated_at) AS latest_update,
       first(fact_id ORDER BY updated_at DESC NULLS LAST, fact_id DESC) AS latest_fact_id,
       count(*) AS fact_rows, count(DISTINCT org_unit) AS facilities
FROM analytics_facts GROUP BY ALL
