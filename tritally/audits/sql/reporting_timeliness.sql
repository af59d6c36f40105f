SELECT source_system, period_code, count(*) AS reports, count(*) FILTER (delay <= 15) AS within_15_days,
       count(*) FILTER (delay <= 45) AS within_45_days, median(delay) AS median_delay, max(delay)::INT AS max_delay
FROM (
    SELECT source_system, period_code, min(created)::DATE - last_day(make_date(period_code[:4]::INT,
               CASE WHEN period_code[5] = 'Q' THEN 3 * period_code[6]::INT ELSE period_code[5:]::INT END, 1)) AS delay
    FROM data_values
    WHERE org_unit IS NOT NULL AND created IS NOT NULL
      AND regexp_full_match(period_code, '[0-9]{4}(0[1-9]|1[0-2]|Q[1-4])')
    GROUP BY source_system, period_code, org_unit, attribute_combo
)
GROUP BY ALL
