WITH RECURSIVE cells AS (
    SELECT fiscal_quarter, site_code, combo_name, seed, khis AS site_target,
           khis / count(*) OVER (PARTITION BY fiscal_quarter, site_code) AS target_share
    FROM (
        SELECT fiscal_quarter, site_code, combo_name, sum(value) AS seed FROM {{quarterly_facts}}
        WHERE source_system = 'DATIM' AND indicator = 'TX_CURR' AND combo_name IS NOT NULL GROUP BY ALL
    )
    JOIN {{quarterly_concordance}} USING (fiscal_quarter, site_code)
    WHERE indicator = 'TX_CURR' AND khis > 0 AND seed > 0
), scalings AS (
    -- Odd steps scale each combo to its target and even steps each site, so twenty passes are forty steps.
    SELECT *, sum(seed) OVER (PARTITION BY fiscal_quarter, combo_name) / sum(seed) OVER (PARTITION BY fiscal_quarter)
              * sum(target_share) OVER (PARTITION BY fiscal_quarter) AS combo_target,
           0 AS step, seed AS fitted
    FROM cells
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, fitted * CASE WHEN step % 2 = 0
        THEN combo_target / sum(fitted) OVER (PARTITION BY fiscal_quarter, combo_name)
        ELSE site_target / sum(fitted) OVER (PARTITION BY fiscal_quarter, site_code) END AS fitted)
    FROM scalings WHERE step < 40
)
SELECT fiscal_quarter, site_code, combo_name, seed, fitted FROM scalings WHERE step = 40
