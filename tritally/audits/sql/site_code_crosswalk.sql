SELECT site_code, count(*) FILTER (source_system = 'KHIS') AS khis_units,
       count(*) FILTER (source_system = 'DATIM') AS datim_units, count(ndw_id) AS ndw_rows,
       min(org_unit) FILTER (source_system = 'KHIS') AS khis_org_unit,
       min(org_unit) FILTER (source_system = 'DATIM') AS datim_org_unit,
       first(facility_name ORDER BY ndw_id DESC NULLS LAST) AS ndw_name,
       CASE WHEN khis_units > 1 OR datim_units > 1 THEN 'ambiguous'
            ELSE ['one', 'two', 'all_three'][greatest(khis_units + datim_units + sign(ndw_rows), 1)] END AS link_status
FROM (SELECT * FROM {{coded_org_units}} UNION ALL BY NAME SELECT * FROM ndw_facts)
WHERE site_code <> ''
GROUP BY site_code
