WITH units AS (
    SELECT *, lower(regexp_replace(unit_name, '[^A-Za-z0-9]', '', 'g')) AS plain FROM {{coded_org_units}}
), candidates AS (
    SELECT * FROM units WHERE source_system = 'KHIS' AND regexp_matches(site_code, '[^0]')
), repairs AS (
    SELECT * FROM (
        SELECT org_unit, site_code AS old_code, coalesce(
            (SELECT c.site_code FROM candidates c WHERE c.org_unit = u.org_unit),
            (SELECT min(c.site_code) FROM candidates c WHERE c.site_code = u.site_code),
            (SELECT CASE WHEN count(*) = 1 THEN min(c.site_code) END FROM candidates c
             WHERE c.plain = u.plain AND c.plain <> '')) AS new_code
        FROM units u WHERE source_system = 'DATIM')
    WHERE new_code IS NOT NULL AND new_code IS DISTINCT FROM old_code
), sums AS (
    SELECT indicator, coalesce(new_code, site_code) AS site_code,
           coalesce(sum(value) FILTER (f.source_system = 'DATIM'), 0) AS datim,
           coalesce(sum(value) FILTER (f.source_system = 'KHIS'), 0) AS khis,
           coalesce(sum(value) FILTER (f.source_system = 'NDW'), 0) AS ndw,
           count(DISTINCT r.org_unit) AS repaired_units,
           coalesce(sum(value) FILTER (r.org_unit IS NOT NULL), 0) AS datim_recovered
    FROM {{indicator_facts}} f
    LEFT JOIN (SELECT source_system, data_id, org_unit, new_code FROM data_values JOIN repairs USING (org_unit)
               WHERE source_system = 'DATIM') r ON r.source_system = f.source_system AND r.data_id = f.row_id
    WHERE in_report AND coalesce(new_code, site_code) IS NOT NULL
    GROUP BY ALL
)
SELECT indicator, site_code, datim, khis, ndw,
       CASE WHEN khis = 0 THEN 0 ELSE datim / khis * 100 END AS concordance_khis_to_datim,
       CASE WHEN khis = 0 THEN 0 ELSE ndw / khis * 100 END AS concordance_khis_to_ndw,
       repaired_units, datim_recovered
FROM sums
