-- Stored raw facts and then landed ones, numbered by `place` in the order in which they count.
SELECT *, row_number() OVER (ORDER BY data_id NULLS LAST, response_id, entry_no) AS place
FROM (SELECT * FROM data_values UNION ALL BY NAME SELECT * FROM {{data_values_flatten}})
