SELECT indicator, fiscal_quarter, (row_number() OVER widest)::INT AS place, site_code, khis, datim, ndw, gap,
       sum(gap) OVER widest / sum(gap) OVER (PARTITION BY indicator, fiscal_quarter) * 100 AS cumulative_pct
FROM (SELECT *, greatest(khis, datim, ndw) - least(khis, datim, ndw) AS gap FROM {{quarterly_concordance}})
WHERE list_count([khis, datim, ndw]) >= 2 AND gap > 0
WINDOW widest AS (PARTITION BY indicator, fiscal_quarter ORDER BY gap DESC, site_code)
QUALIFY place <= 20
