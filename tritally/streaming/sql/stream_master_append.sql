SELECT * EXCLUDE (value) FROM {{labelled_facts}} WHERE source_system IN ('KHIS', 'DATIM')
