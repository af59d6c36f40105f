-- Each fact once per report rule whose condition it meets; `in_report` if it is also in the rule's periods.
WITH facts AS (
    SELECT source_system, data_id AS row_id, site_code, unit_name AS site_name, period_code, value_text, value,
           data_element, upper(numerdom) AS code, lower(program_area) AS programme,
           lower(hiv_status) AS status, combo_name, age_group, sex
    FROM {{labelled_facts}} WHERE source_system IN ('KHIS', 'DATIM')
    UNION ALL BY NAME
    SELECT 'NDW' AS source_system, ndw_id AS row_id, site_code, facility_name AS site_name, period_code,
           reported::VARCHAR AS value_text, reported::DOUBLE AS value, indicator_name AS data_element
    FROM ndw_facts
)
SELECT *, 'HTS_TST_POS' AS indicator, true AS in_report FROM facts
WHERE source_system = 'KHIS'
  AND code IN ('HV01-17', 'HV01-18', 'HV01-19', 'HV01-20', 'HV01-21', 'HV01-22', 'HV01-23', 'HV01-24', 'HV01-25')
UNION ALL SELECT *, 'TX_CURR', period_code = '202406' FROM facts
WHERE source_system = 'KHIS'
  AND code IN ('HV03-028', 'HV03-029', 'HV03-030', 'HV03-031', 'HV03-032', 'HV03-033', 'HV03-034', 'HV03-035',
               'HV03-036', 'HV03-037')
UNION ALL SELECT *, 'MAT_HAART', true FROM facts
WHERE source_system = 'KHIS' AND code IN ('HV02-16', 'HV02-17', 'HV02-18', 'HV02-19', 'HV02-21')
UNION ALL SELECT *, 'Infant Profilaxis', true FROM facts
WHERE source_system = 'KHIS' AND code IN ('HV02-39', 'HV02-40', 'HV02-41')
UNION ALL SELECT *, 'HTS_TST_POS', period_code = '2024Q2' FROM facts
WHERE source_system = 'DATIM' AND programme = 'hts_tst ' AND status = ' positive'
UNION ALL SELECT *, 'TX_CURR', period_code = '2024Q2' FROM facts
WHERE source_system = 'DATIM' AND contains(lower(data_element), lower('Hyvw9VnZ2ch'))
UNION ALL SELECT *, 'MAT_HAART', period_code = '2024Q2' FROM facts
WHERE source_system = 'DATIM' AND regexp_matches(programme, '(?s)pmtct.art')
UNION ALL SELECT *, 'HTS_TST_POS', period_code IN ('202404', '202405', '202406') FROM facts
WHERE source_system = 'NDW' AND upper(data_element) = 'HTSTSTPOS'
UNION ALL SELECT *, 'TX_CURR', period_code = '202406' FROM facts
WHERE source_system = 'NDW' AND upper(data_element) = 'TXCURR'
