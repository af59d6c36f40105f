WITH months AS (
    SELECT *, period_code[:4]::INT * 12 + period_code[5:]::INT AS month_no
    FROM {{monthly_concordance}} WHERE discordant
), starts AS (
    SELECT m.* FROM months m ANTI JOIN months b
    ON b.indicator = m.indicator AND b.site_code = m.site_code AND b.month_no = m.month_no - 1
)
SELECT m.indicator, m.site_code, s.period_code AS first_period, max(m.period_code) AS last_period,
       count(*)::INT AS month_count, sum(m.ndw - m.khis) AS net_gap,
       CASE WHEN max(m.ndw - m.khis) < 0 THEN 'under' WHEN min(m.ndw - m.khis) > 0 THEN 'over'
            ELSE 'mixed' END AS direction
FROM months m ASOF JOIN starts s
ON s.indicator = m.indicator AND s.site_code = m.site_code AND m.month_no >= s.month_no
GROUP BY ALL HAVING count(*) >= 3
