SELECT source_system, data_element, org_unit, period_code, category_combo, attribute_combo,
       last(value_text ORDER BY place) AS kept_value, last(last_updated ORDER BY place) AS kept_updated,
       last(value_text ORDER BY last_updated NULLS FIRST, place) AS newest_value,
       max(last_updated) AS newest_updated
FROM {{deliveries}}
GROUP BY ALL HAVING kept_updated < newest_updated AND kept_value IS DISTINCT FROM newest_value
