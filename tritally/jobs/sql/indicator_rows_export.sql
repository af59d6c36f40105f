SELECT source_system, row_id,
       CASE WHEN source_system = 'NDW' THEN data_element
            WHEN indicator = 'MAT_HAART' THEN 'PMTCT_ART(MAT HAART)' ELSE indicator END AS indicator,
       site_code, site_name, period_code, value_text
FROM {{indicator_facts}} WHERE in_report
