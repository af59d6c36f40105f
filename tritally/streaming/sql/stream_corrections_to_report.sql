WITH loaded_facts AS {{data_values_load}}
SELECT * FROM (WITH data_values AS (SELECT * FROM loaded_facts) SELECT * FROM {{concordance_report}})
