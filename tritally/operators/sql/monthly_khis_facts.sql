-- The KHIS facts with an org unit and a valid month, numbered so that consecutive months differ by one.
SELECT *, TRY_CAST(period_code[:4] AS INT) * 12 + TRY_CAST(period_code[5:] AS INT) AS month_no
FROM {{valued_facts}}
WHERE source_system = 'KHIS' AND org_unit IS NOT NULL AND regexp_full_match(period_code, '[0-9]{4}(0[1-9]|1[0-2])')
