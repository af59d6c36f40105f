WITH months AS (
    SELECT site_code, period_code, month_no, (sum(reported) FILTER (name = 'TXCURR'))::BIGINT AS on_treatment,
           coalesce(sum(reported) FILTER (name = 'TXNEW'), 0)::BIGINT AS started
    FROM {{monthly_warehouse_facts}} WHERE site_code IS NOT NULL
    GROUP BY ALL HAVING on_treatment IS NOT NULL
)
SELECT m.site_code, m.period_code, m.on_treatment, m.started, b.on_treatment AS previous,
       b.on_treatment + m.started - m.on_treatment AS lost,
       m.on_treatment / nullif(b.on_treatment + m.started, 0) * 100 AS retention_pct
FROM months m LEFT JOIN months b ON b.site_code = m.site_code AND b.month_no = m.month_no - 1
