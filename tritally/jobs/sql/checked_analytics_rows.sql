-- Every flattened analytics row with its dates, its catalog fields and its violations, '' if it has none.
SELECT f.*, r.start_date, r.end_date, element_name, element_code, program_area, dataset, concat_ws(',',
    CASE WHEN NOT width_ok THEN 'width' END,
    CASE WHEN value_text <> '' AND reported IS NULL THEN 'count' END,
    CASE WHEN list_count([county_name, sub_county_name, ward_name, facility_name, org_unit, site_code,
                          f.period_code, start_date::VARCHAR, end_date::VARCHAR]) < 9 THEN 'missing' END,
    CASE WHEN length(f.period_code) > 6
           OR list_max([length(t) FOR t IN [org_unit, site_code, data_element, element_code, dataset]]) > 50
           OR list_max([length(t) FOR t IN [county_name, sub_county_name, ward_name, program_area]]) > 100
           OR list_max([length(t) FOR t IN [facility_name, element_name]]) > 255 THEN 'length' END,
    CASE WHEN row_no IS NULL THEN 'unlisted' END) AS violations
FROM {{analytics_flatten}} f
JOIN api_responses r USING (response_id)
LEFT JOIN {{first_catalog_rows}} USING (data_element)
