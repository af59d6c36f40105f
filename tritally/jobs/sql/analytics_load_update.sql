SELECT data_element, period_code, county_name, count(fact_id) AS stored_rows,
       count(response_id) AS appended_rows, sum(reported)::BIGINT AS total
FROM (
    SELECT * FROM analytics_facts
    UNION ALL BY NAME
    SELECT * FROM {{analytics_load}} ANTI JOIN analytics_facts USING (data_element, period_code)
)
GROUP BY ALL
