WITH reports AS (
    SELECT org_unit, attribute_combo, period_code, month_no,
           list_sort(list(DISTINCT to_json([data_element, category_combo, value_text])::VARCHAR)) AS content
    FROM {{monthly_khis_facts}} WHERE attribute_combo IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY org_unit, attribute_combo, content ORDER BY month_no) AS run
    FROM reports WHERE len(content) >= 5
)
SELECT org_unit, attribute_combo, period_code,
       min(period_code) OVER (PARTITION BY org_unit, attribute_combo, content, run) AS original_period,
       len(content)::INT AS entries
FROM runs QUALIFY period_code > original_period
