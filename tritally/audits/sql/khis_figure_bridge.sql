WITH last_rows AS (
    SELECT max(data_id) AS row_id, true AS is_last FROM data_values
    GROUP BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
), parts AS (
    SELECT *, CASE WHEN period_code IN ('202404', '202405', '202406')
                   THEN if(is_last, 'like_for_like', 'superseded') ELSE 'other_periods' END AS part
    FROM {{indicator_facts}} LEFT JOIN last_rows USING (row_id)
    WHERE source_system = 'KHIS' AND in_report AND site_code IS NOT NULL
)
SELECT indicator, site_code, coalesce(sum(value), 0) AS published,
       coalesce(sum(value) FILTER (part = 'other_periods'), 0) AS other_periods,
       coalesce(sum(value) FILTER (part = 'superseded'), 0) AS superseded,
       coalesce(sum(value) FILTER (part = 'like_for_like'), 0) AS like_for_like
FROM parts GROUP BY ALL
