WITH filed AS (SELECT DISTINCT org_unit, period_code, month_no FROM {{monthly_khis_facts}}),
spaced AS (
    SELECT *, (SELECT max(month_no) FROM filed) AS latest,
           lead(month_no) OVER (PARTITION BY org_unit ORDER BY month_no) AS next_no
    FROM filed
)
SELECT org_unit, min(period_code) AS first_period, max(period_code) AS last_period,
       max(latest - month_no + 1) AS expected_months, count(*)::INT AS reported_months,
       reported_months / expected_months * 100 AS completeness_pct,
       max(coalesce(next_no, latest + 1) - month_no - 1) AS longest_gap
FROM spaced GROUP BY org_unit
