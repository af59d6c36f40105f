-- Every raw fact with its names, the labels cut from them, and its value.
SELECT source_system, data_id, category_combo, combo_name,
       string_split(combo_name, ',')[1] AS age_group,
       string_split(combo_name, ',')[:2][-1] AS sex,
       string_split(combo_name, ',')[-1] AS hiv_status,
       data_element, element_name,
       string_split(element_name, '(')[1] AS program_area,
       string_split(element_name, ',')[:2][-1] AS service_del,
       CASE source_system WHEN 'KHIS' THEN string_split(element_name, ' ')[-1]
            ELSE string_split(string_split(element_name, '(')[-1], ',')[1] END AS numerdom,
       trim(string_split(element_name, ',')[:3][-1], ' ') AS disaggregation,
       CASE WHEN contains(lower(string_split(element_name, ':')[-1]), 'received results')
            THEN trim(string_split(disaggregation, '/')[1], ' ') END AS modality,
       site_code, org_unit, unit_name, period_code,
       CASE period_code WHEN '2023Q4' THEN '2024Q1' WHEN '2024Q1' THEN '2024Q2'
            WHEN '2024Q2' THEN '2024Q3' WHEN '2024Q3' THEN '2024Q4' ELSE 'N/A' END AS fiscal_quarter,
       value_text, value
FROM {{valued_facts}}
LEFT JOIN category_combos USING (source_system, category_combo)
LEFT JOIN data_elements USING (source_system, data_element)
LEFT JOIN {{coded_org_units}} USING (source_system, org_unit)
