SELECT data_element, period_code, ['nation', 'county', 'sub_county', 'ward'][depth + 1] AS area_level,
       CASE WHEN depth >= 1 THEN f.county_name END AS county_name,
       CASE WHEN depth >= 2 THEN f.sub_county_name END AS sub_county_name,
       CASE WHEN depth >= 3 THEN f.ward_name END AS ward_name,
       count(*) AS facilities, count(reported) AS reporting, sum(reported)::BIGINT AS total
FROM (SELECT *, unnest(range(4)) AS depth FROM {{current_analytics_facts}}) f
GROUP BY ALL
