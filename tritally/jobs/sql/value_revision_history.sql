WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR value_text IS DISTINCT FROM lag(value_text) OVER in_order AS opens
    FROM {{deliveries}}
    WINDOW in_order AS (
        PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
        ORDER BY place)
), versions AS (
    SELECT source_system, data_element, org_unit, period_code, category_combo, attribute_combo, version_no,
           value_text, count(*) AS deliveries, first(fetched_at ORDER BY place) AS known_from
    FROM (
        SELECT *, (sum(opens::INT) OVER (
            PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
            ORDER BY place))::INT AS version_no
        FROM marked)
    GROUP BY ALL
)
SELECT *, lead(known_from) OVER in_order AS known_until, lead(version_no) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (
    PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
    ORDER BY version_no)
