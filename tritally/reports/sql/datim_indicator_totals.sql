SELECT source_system, indicator, site_code, site_name, '2024Q3' AS fiscal_quarter, sum(value) AS total
FROM {{indicator_facts}} WHERE in_report AND source_system = 'DATIM'
GROUP BY ALL
