WITH lines AS (
    SELECT org_unit, period_code, upper(string_split(element_name, ' ')[-1]) AS code, value
    FROM {{valued_facts}} JOIN data_elements USING (source_system, data_element)
    WHERE source_system = 'KHIS' AND org_unit IS NOT NULL AND period_code IS NOT NULL
    QUALIFY data_id = max(data_id) OVER (
        PARTITION BY data_element, org_unit, period_code, category_combo, attribute_combo)
), sums AS (
    SELECT org_unit, period_code, 'positive_total' AS check_name,
           sum(value) FILTER (code SIMILAR TO 'HV01-(1[7-9]|2[0-5])') AS counted,
           sum(value) FILTER (code = 'HV01-26') AS control
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT org_unit, period_code, 'maternal_total', sum(value) FILTER (code SIMILAR TO 'HV02-(1[6-9]|21)'),
           sum(value) FILTER (code = 'HV02-20')
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT org_unit, period_code, 'positive_within_tested', sum(value) FILTER (code SIMILAR TO 'HV01-(1[7-9]|2[0-5])'),
           sum(value) FILTER (code IN ('HV01-01', 'HV01-02'))
    FROM lines GROUP BY ALL
)
SELECT *, coalesce(counted, 0) - coalesce(control, 0) AS difference
FROM sums WHERE difference > 0.000001 OR difference < -0.000001 AND check_name != 'positive_within_tested'
