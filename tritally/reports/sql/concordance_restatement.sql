WITH loaded_facts AS {{data_values_load}},
published AS {{concordance_report}},
restated AS (WITH data_values AS (SELECT * FROM loaded_facts) SELECT * FROM {{concordance_report}})
SELECT indicator, site_code, CASE WHEN b.khis IS NULL THEN 'added' ELSE 'restated' END AS change_kind,
       b.khis AS khis_before, a.khis AS khis_after, b.datim AS datim_before, a.datim AS datim_after,
       b.concordance_khis_to_datim AS pct_before, a.concordance_khis_to_datim AS pct_after
FROM restated a LEFT JOIN published b USING (indicator, site_code)
WHERE b.khis IS NULL OR abs(a.khis - b.khis) > 0.000001 OR abs(a.datim - b.datim) > 0.000001
