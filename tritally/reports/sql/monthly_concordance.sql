WITH months AS (
    SELECT indicator, site_code, period_code, sum(value) FILTER (source_system = 'KHIS') AS khis,
           sum(value) FILTER (source_system = 'NDW') AS ndw,
           TRY_CAST(period_code[:4] AS INT) * 12 + TRY_CAST(period_code[5:] AS INT) AS month_no
    FROM {{indicator_facts}}
    WHERE source_system <> 'DATIM' AND indicator IN ('HTS_TST_POS', 'TX_CURR') AND site_code IS NOT NULL
      AND regexp_full_match(period_code, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY indicator, site_code, period_code
)
SELECT * EXCLUDE (month_no), ndw / nullif(khis, 0) * 100 AS ndw_pct,
       (SELECT sum(r.ndw) / nullif(sum(r.khis), 0) * 100 FROM months r
        WHERE r.indicator = m.indicator AND r.site_code = m.site_code AND m.month_no - r.month_no BETWEEN 0 AND 2
          AND r.khis IS NOT NULL AND r.ndw IS NOT NULL) AS rolling_pct,
       10 * abs(ndw - khis) > abs(khis) AS discordant
FROM months m
