SELECT period_code, modality, tested, positive, positive / nullif(tested, 0) * 100 AS yield_pct,
       positive / nullif(sum(positive) OVER (PARTITION BY period_code), 0) * 100 AS positive_share_pct, sites
FROM (
    SELECT period_code, modality, coalesce(sum(value), 0) AS tested,
           coalesce(sum(value) FILTER (upper(trim(hiv_status, ' ')) = 'POSITIVE'), 0) AS positive,
           count(DISTINCT site_code) AS sites
    FROM {{labelled_facts}}
    WHERE source_system = 'DATIM' AND modality IS NOT NULL AND upper(trim(program_area, ' ')) = 'HTS_TST'
      AND upper(trim(hiv_status, ' ')) IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
)
