WITH points AS (
    SELECT indicator, fiscal_quarter, compared, ln(khis) AS x, ln(other) AS y
    FROM (SELECT *, unnest(['DATIM', 'NDW']) AS compared, unnest([datim, ndw]) AS other FROM {{quarterly_concordance}})
    WHERE khis > 0 AND other > 0
), lines AS (
    SELECT indicator, fiscal_quarter, compared, count(*) AS sites, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING sites >= 3 AND count(DISTINCT x) >= 2
)
SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS residual_rms, exp(avg(y - x)) AS typical_ratio
FROM lines JOIN points USING (indicator, fiscal_quarter, compared)
GROUP BY ALL
