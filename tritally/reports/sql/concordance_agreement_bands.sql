SELECT indicator, fiscal_quarter, compared,
       CASE WHEN khis IS NULL THEN CASE WHEN x IS NULL THEN 'neither' ELSE 'no_baseline' END
            WHEN x IS NULL THEN 'not_reported' WHEN x = khis THEN 'equal'
            WHEN 20 * abs(x - khis) <= abs(khis) THEN 'within_5'
            WHEN 10 * abs(x - khis) <= abs(khis) THEN 'within_10'
            WHEN x < khis THEN 'under' ELSE 'over' END AS band,
       count(*) AS sites,
       count(*) / sum(count(*)) OVER (PARTITION BY indicator, fiscal_quarter, compared) * 100 AS share_pct
FROM (SELECT *, unnest(['DATIM', 'NDW']) AS compared, unnest([datim, ndw]) AS x FROM {{quarterly_concordance}})
GROUP BY indicator, fiscal_quarter, compared, band
