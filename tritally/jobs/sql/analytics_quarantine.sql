SELECT response_id, entry_no, element_no, data_element, period_code, org_unit, value_text, violations
FROM {{checked_analytics_rows}} WHERE violations <> ''
