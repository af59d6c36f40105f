-- The raw facts with `value`: the number that their text starts with, 0 if none, null if null.
SELECT *,
       CASE WHEN value_text IS NOT NULL THEN coalesce(TRY_CAST(regexp_extract(
           value_text, '^[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0)
       END AS value
FROM data_values
