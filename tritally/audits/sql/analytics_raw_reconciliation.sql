WITH summed AS (
    SELECT org_unit, data_element, period_code, sum(value) AS raw_value
    FROM {{valued_facts}} SEMI JOIN analytics_facts USING (data_element, period_code)
    WHERE source_system = 'KHIS' AND org_unit IS NOT NULL GROUP BY ALL
)
SELECT org_unit, data_element, period_code, reported AS analytics_value, raw_value,
       CASE WHEN reported IS NULL THEN if(raw_value IS NULL, 'both_blank', 'raw_only')
            WHEN raw_value IS NULL THEN 'analytics_only'
            WHEN abs(reported - raw_value) <= 0.000001 THEN 'equal' ELSE 'different' END AS finding
FROM {{current_analytics_facts}} FULL JOIN summed USING (org_unit, data_element, period_code)
