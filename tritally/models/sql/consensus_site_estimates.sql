WITH RECURSIVE logs AS (
    SELECT indicator, site_code, fiscal_quarter, ln(khis) AS k, ln(datim) AS d, ln(ndw) AS n
    FROM {{quarterly_concordance}} WHERE khis > 0 AND datim > 0 AND ndw > 0
), weights AS (
    SELECT DISTINCT indicator, 0 AS pass, 1::DOUBLE AS wk, 1::DOUBLE AS wd, 1::DOUBLE AS wn FROM logs
    UNION ALL
    SELECT indicator, pass + 1, ln((ek + ed + en) / ek), ln((ek + ed + en) / ed), ln((ek + ed + en) / en)
    FROM (
        SELECT indicator, pass, 1e-6 + avg((k - centre) ** 2) AS ek, 1e-6 + avg((d - centre) ** 2) AS ed,
               1e-6 + avg((n - centre) ** 2) AS en
        FROM (SELECT *, (wk * k + wd * d + wn * n) / (wk + wd + wn) AS centre
              FROM logs JOIN weights USING (indicator) WHERE pass < 10)
        GROUP BY indicator, pass
    )
)
SELECT indicator, site_code, fiscal_quarter, exp((wk * k + wd * d + wn * n) / (wk + wd + wn)) AS consensus,
       wk / (wk + wd + wn) AS khis_weight, wd / (wk + wd + wn) AS datim_weight, wn / (wk + wd + wn) AS ndw_weight
FROM logs JOIN weights USING (indicator) WHERE pass = 10
