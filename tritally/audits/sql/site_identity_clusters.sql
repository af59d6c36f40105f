WITH RECURSIVE listed AS (
    SELECT org_unit, site_code FROM {{coded_org_units}}
    UNION SELECT org_unit, trim(site_code, ' ') FROM analytics_facts
), ties AS (
    SELECT * FROM listed WHERE NOT regexp_full_match(site_code, '0*')
), reach AS (
    SELECT org_unit, org_unit AS reached FROM listed
    UNION
    SELECT r.org_unit, b.org_unit FROM reach r JOIN ties a ON a.org_unit = r.reached JOIN ties b USING (site_code)
)
SELECT r.org_unit, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_units,
       count(DISTINCT site_code) AS cluster_codes
FROM reach r LEFT JOIN ties t ON t.org_unit = r.reached
GROUP BY r.org_unit
