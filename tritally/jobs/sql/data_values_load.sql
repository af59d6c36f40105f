-- A new key takes its first entry's number among the arrivals, counted on from the greatest stored id.
SELECT coalesce(min(data_id), min(place) + (SELECT greatest(max(data_id), 0) - count(*) FROM data_values)) AS data_id,
       source_system, data_element, org_unit, period_code, category_combo, attribute_combo,
       last(COLUMNS(['value_text', 'stored_by', 'created', 'last_updated', 'followup', 'comment_text']) ORDER BY place),
       count(data_id) = 0 AS is_new
FROM {{deliveries}}
GROUP BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
