SELECT table_name, violation, count(*) AS refused_rows, max(row_id) AS latest_id
FROM (
    SELECT 'data_values' AS table_name, 'missing' AS violation, data_id AS row_id FROM data_values
    WHERE (source_system || data_element || org_unit || period_code) IS NULL
    UNION ALL SELECT 'data_values', 'length', data_id FROM data_values
    WHERE length(period_code) > 50 OR strlen(comment_text) > 65535
       OR list_max([length(t) FOR t IN [data_element, org_unit, category_combo, attribute_combo, value_text,
                                        stored_by]]) > 255
    UNION ALL SELECT 'data_values', 'repeated_key', data_id FROM data_values
    QUALIFY data_id > min(data_id) OVER (
        PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo)
    UNION ALL SELECT 'analytics_facts', 'missing', fact_id FROM analytics_facts
    WHERE (county_name || sub_county_name || ward_name || facility_name || org_unit || site_code
           || period_code || start_date || end_date) IS NULL
    UNION ALL SELECT 'analytics_facts', 'length', fact_id FROM analytics_facts
    WHERE length(period_code) > 6
       OR list_max([length(t) FOR t IN [org_unit, site_code, data_element, element_code, dataset]]) > 50
       OR list_max([length(t) FOR t IN [county_name, sub_county_name, ward_name, program_area]]) > 100
       OR list_max([length(t) FOR t IN [facility_name, element_name]]) > 255
    UNION ALL SELECT 'analytics_facts', 'repeated_key', fact_id FROM analytics_facts
    QUALIFY fact_id > min(fact_id) OVER (PARTITION BY org_unit, data_element, period_code)
    UNION ALL SELECT 'ndw_facts', 'length', ndw_id FROM ndw_facts
    WHERE length(period_code) > 6 OR length(report_month) > 2 OR length(report_year) > 4
       OR list_max([length(t) FOR t IN [site_code, facility_name, county_name, program_name, indicator_name]]) > 255
    UNION ALL SELECT 'load_ledger', 'missing', attempt_id FROM load_ledger
    WHERE data_element IS NULL OR period_code IS NULL
    UNION ALL SELECT 'load_ledger', 'length', attempt_id FROM load_ledger
    WHERE length(period_code) > 6 OR length(data_element) > 50
    UNION ALL SELECT 'load_ledger', 'unknown_status', attempt_id FROM load_ledger
    WHERE load_status NOT IN ('completed', 'failed')
)
GROUP BY ALL
