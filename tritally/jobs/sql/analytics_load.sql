SELECT response_id, entry_no, element_no, county_name, sub_county_name, ward_name, facility_name, org_unit,
       site_code, data_element, start_date, end_date, period_code, reported, element_name, element_code,
       program_area, dataset
FROM {{checked_analytics_rows}} JOIN {{analytics_unit_outcomes}} USING (data_element, period_code)
WHERE outcome = 'completed' AND violations = ''
