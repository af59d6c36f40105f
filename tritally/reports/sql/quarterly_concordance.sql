SELECT indicator, site_code, fiscal_quarter, sum(value) FILTER (source_system = 'KHIS') AS khis,
       sum(value) FILTER (source_system = 'DATIM') AS datim, sum(value) FILTER (source_system = 'NDW') AS ndw,
       datim / nullif(khis, 0) * 100 AS datim_pct, ndw / nullif(khis, 0) * 100 AS ndw_pct
FROM {{quarterly_facts}}
GROUP BY indicator, site_code, fiscal_quarter
