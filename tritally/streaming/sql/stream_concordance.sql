SELECT * FROM {{concordance_report}}
