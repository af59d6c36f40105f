SELECT county_name, data_element, period_code, count(*) AS facilities, sum(reported)::BIGINT AS total
FROM {{current_analytics_facts}} GROUP BY ALL
