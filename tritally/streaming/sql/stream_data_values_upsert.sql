SELECT * EXCLUDE (response_id, entry_no, fetched_at), response_id, entry_no
FROM {{data_values_flatten}}
QUALIFY row_number() OVER (
    PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
    ORDER BY response_id DESC, entry_no DESC) = 1
