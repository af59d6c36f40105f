SELECT indicator, period_code, grouping(age_group) = 1 AS all_ages, grouping(sex) = 1 AS all_sexes, age_group, sex,
       sum(value) AS total, count(DISTINCT site_code) AS sites
FROM (SELECT * REPLACE (trim(age_group, ' ') AS age_group, trim(sex, ' ') AS sex) FROM {{indicator_facts}}
      WHERE source_system = 'DATIM')
GROUP BY indicator, period_code, CUBE (age_group, sex)
