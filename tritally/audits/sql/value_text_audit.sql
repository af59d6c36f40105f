SELECT source_system, data_element,
       CASE WHEN value_text IS NULL THEN 'missing'
            WHEN regexp_full_match(value_text, '[0-9]+') THEN 'plain'
            WHEN regexp_full_match(
                value_text, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*') THEN 'numeric'
            WHEN regexp_matches(value_text, '^[ \t-\r]*[+-]?\.?[0-9]') THEN 'prefix'
            ELSE 'no_number' END AS value_class,
       count(*) AS fact_rows, sum(value) AS total, min(value_text) AS example
FROM {{valued_facts}}
GROUP BY ALL
