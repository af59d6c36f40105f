-- What a load without resume or update makes of each unit that an analytics call names.
SELECT data_element, period_code,
       CASE WHEN any_value(dataset) = 'Ver.2023' AND period_code > '202402' THEN 'gated'
            WHEN bool_and(answered) THEN 'completed' ELSE 'failed' END AS outcome
FROM (
    SELECT unnest(string_split(subject, ';')) AS data_element, period_code,
           bool_or(usable) OVER (PARTITION BY request_id) AS answered
    FROM {{judged_responses}} WHERE feed = 'analytics'
)
LEFT JOIN {{first_catalog_rows}} USING (data_element)
GROUP BY data_element, period_code
