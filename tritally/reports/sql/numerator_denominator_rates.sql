WITH flagged AS (
    SELECT * REPLACE (trim(program_area, ' ') AS program_area) FROM {{labelled_facts}}
    WHERE source_system = 'DATIM' AND numerdom IN ('N', 'D')
)
SELECT program_area, site_code, period_code, sum(value) FILTER (numerdom = 'N') AS numerator,
       sum(value) FILTER (numerdom = 'D') AS denominator,
       CASE WHEN denominator > 0 THEN numerator / denominator * 100 END AS rate_pct,
       CASE WHEN denominator IS NULL OR denominator <= 0 THEN 'no_denominator'
            WHEN numerator IS NULL THEN 'no_numerator'
            WHEN numerator > denominator THEN 'over_100' ELSE 'ok' END AS finding
FROM flagged
WHERE site_code IS NOT NULL AND period_code IS NOT NULL
  AND program_area IN (SELECT program_area FROM flagged WHERE numerdom = 'D')
GROUP BY program_area, site_code, period_code
