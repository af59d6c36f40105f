-- The warehouse facts of a valid month, with the indicator name in upper case.
SELECT *, upper(indicator_name) AS name,
       TRY_CAST(period_code[:4] AS INT) * 12 + TRY_CAST(period_code[5:] AS INT) AS month_no
FROM ndw_facts
WHERE regexp_full_match(period_code, '[0-9]{4}(0[1-9]|1[0-2])')
