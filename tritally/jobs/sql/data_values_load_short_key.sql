SELECT coalesce(min(data_id), min(place) + (SELECT greatest(max(data_id), 0) - count(*) FROM data_values)) AS data_id,
       source_system, data_element, org_unit, period_code,
       first(COLUMNS(['category_combo', 'attribute_combo']) ORDER BY place),
       last(COLUMNS(['value_text', 'stored_by', 'created', 'last_updated', 'followup', 'comment_text']) ORDER BY place),
       count(DISTINCT [category_combo, attribute_combo]) AS breakdowns
FROM {{deliveries}}
GROUP BY source_system, data_element, org_unit, period_code
