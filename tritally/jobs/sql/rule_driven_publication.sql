SELECT indicator_label AS indicator, site_code,
       coalesce(sum(value) FILTER (source_system = 'DATIM'), 0) AS datim,
       coalesce(sum(value) FILTER (source_system = 'KHIS'), 0) AS khis,
       coalesce(sum(value) FILTER (source_system = 'NDW'), 0) AS ndw,
       CASE WHEN khis = 0 THEN 0 ELSE datim / khis * 100 END AS concordance_khis_to_datim,
       CASE WHEN khis = 0 THEN 0 ELSE ndw / khis * 100 END AS concordance_khis_to_ndw,
       count(*) AS exported_rows
FROM {{rule_matches}} WHERE rule_id IS NOT NULL AND site_code IS NOT NULL
GROUP BY indicator_label, site_code
