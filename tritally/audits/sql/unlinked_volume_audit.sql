SELECT *, total / nullif(sum(total) OVER (PARTITION BY source_system, indicator), 0) * 100 AS share_pct
FROM (
    SELECT source_system, indicator,
           CASE WHEN site_code IS NULL THEN 'no_code'
                WHEN regexp_full_match(site_code, '0*') THEN 'placeholder_code'
                WHEN indicator = 'Infant Profilaxis' THEN 'not_compared'
                WHEN NOT has_baseline THEN 'no_baseline'
                WHEN systems > 1 THEN 'matched' ELSE 'unmatched' END AS link,
           count(DISTINCT site_code) AS site_codes, coalesce(sum(value), 0) AS total
    FROM (SELECT *, count(DISTINCT source_system) OVER (PARTITION BY indicator, site_code) AS systems,
                 bool_or(source_system = 'KHIS') OVER (PARTITION BY indicator, site_code) AS has_baseline
          FROM {{indicator_facts}} WHERE in_report)
    GROUP BY ALL
)
