WITH checked AS (
    SELECT 'metadata' AS feed, coalesce(violations, '') AS violations FROM {{checked_list_entries}}
    UNION ALL
    SELECT 'analytics', violations
    FROM {{checked_analytics_rows}} cells JOIN {{analytics_unit_outcomes}} units USING (data_element)
    WHERE outcome = 'completed' AND cells.period_code IS NOT DISTINCT FROM units.period_code
)
SELECT feed, verdict, count(*) AS row_count
FROM (SELECT feed, unnest(string_split(if(violations = '', 'accepted', 'refused,' || violations), ',')) AS verdict
      FROM checked)
GROUP BY ALL
