SELECT * EXCLUDE (source_system, value) FROM {{labelled_facts}} WHERE source_system = 'DATIM'
