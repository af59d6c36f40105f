WITH places AS (
    SELECT trim(f.site_code, ' ') AS code, county_name, sub_county_name, ward_name FROM analytics_facts f
    WHERE code <> '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY fact_id DESC) = 1
), sums AS (
    SELECT indicator, ['nation', 'county', 'sub_county', 'ward'][depth + 1] AS area_level,
           CASE WHEN depth >= 1 THEN coalesce(p.county_name, 'Unknown') END AS county_name,
           CASE WHEN depth >= 2 THEN coalesce(p.sub_county_name, 'Unknown') END AS sub_county_name,
           CASE WHEN depth >= 3 THEN coalesce(p.ward_name, 'Unknown') END AS ward_name,
           count(*) AS sites, sum(khis) AS khis, sum(datim) AS datim, sum(ndw) AS ndw
    FROM (SELECT *, unnest(range(4)) AS depth FROM {{concordance_report}}) LEFT JOIN places p ON code = site_code
    GROUP BY ALL
)
SELECT *, CASE WHEN khis = 0 THEN 0 ELSE datim / khis * 100 END AS datim_pct,
       CASE WHEN khis = 0 THEN 0 ELSE ndw / khis * 100 END AS ndw_pct
FROM sums
