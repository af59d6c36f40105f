SELECT *, positive / nullif(tested, 0) * 100 AS yield_pct, started / nullif(positive, 0) * 100 AS linkage_pct,
       (sum(started) OVER (PARTITION BY county, fiscal_year ORDER BY period_code))::BIGINT AS started_ytd
FROM (
    SELECT CASE WHEN trim(county_name, ' ') <> '' THEN upper(trim(county_name, ' ')) ELSE 'UNKNOWN' END AS county,
           period_code, period_code[:4]::INT + (period_code[5:] >= '10')::INT AS fiscal_year,
           coalesce(sum(reported) FILTER (name = 'HTSTST'), 0)::BIGINT AS tested,
           coalesce(sum(reported) FILTER (name = 'HTSTSTPOS'), 0)::BIGINT AS positive,
           coalesce(sum(reported) FILTER (name = 'TXNEW'), 0)::BIGINT AS started
    FROM {{monthly_warehouse_facts}} WHERE name IN ('HTSTST', 'HTSTSTPOS', 'TXNEW')
    GROUP BY ALL
)
