SELECT source_system, indicator, site_code, site_name, period_code, sum(value) AS total
FROM {{indicator_facts}} WHERE in_report AND source_system = 'KHIS'
GROUP BY ALL
