-- The indicator facts that count towards a fiscal quarter. Of a stock's months, only the closing one does.
SELECT *, CASE WHEN quarter_no = 4 THEN (year_no + 1) || 'Q1' ELSE year_no || 'Q' || (quarter_no + 1) END
          AS fiscal_quarter
FROM (
    SELECT *, TRY_CAST(period_code[:4] AS INT) AS year_no, TRY_CAST(period_code[5:] AS INT) AS month_no,
           coalesce((month_no + 2) // 3, TRY_CAST(period_code[6:] AS INT)) AS quarter_no
    FROM {{indicator_facts}}
    WHERE site_code IS NOT NULL AND regexp_full_match(period_code,
        CASE WHEN source_system = 'DATIM' THEN '[0-9]{4}Q[1-4]' ELSE '[0-9]{4}(0[1-9]|1[0-2])' END)
)
WHERE source_system = 'DATIM' OR indicator <> 'TX_CURR' OR month_no % 3 = 0
