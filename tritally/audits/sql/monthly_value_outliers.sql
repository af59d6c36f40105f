WITH points AS (
    SELECT org_unit, data_element, period_code, sum(value) AS total FROM {{monthly_khis_facts}}
    WHERE data_element IS NOT NULL AND value_text IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT * FROM points
    JOIN (SELECT org_unit, data_element, median(total) AS series_median FROM points GROUP BY ALL HAVING count(*) >= 6)
    USING (org_unit, data_element)
)
SELECT *, (total - series_median) / greatest(deviation, 1) AS score
FROM centred
JOIN (SELECT org_unit, data_element, median(abs(total - series_median)) AS deviation FROM centred GROUP BY ALL)
USING (org_unit, data_element)
WHERE abs(total - series_median) > 5 * greatest(deviation, 1)
