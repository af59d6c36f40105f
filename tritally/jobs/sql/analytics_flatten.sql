WITH answers AS (
    SELECT response_id, period_code, string_split(subject, ';') AS elements,
           json_extract(document, '$.rows[*]') AS items
    FROM {{judged_responses}} WHERE feed = 'analytics' AND usable
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
), entries AS (
    SELECT * EXCLUDE (items), json_extract_string(unnest(items), '$[*]') AS cells,
           generate_subscripts(items, 1)::INT AS entry_no
    FROM answers
)
SELECT response_id, entry_no, element_no, data_element, period_code,
       replace(cells[2], ' County', '') AS county_name, replace(cells[3], ' Sub County', '') AS sub_county_name,
       replace(cells[4], ' Ward', '') AS ward_name, cells[5] AS facility_name, cells[6] AS org_unit,
       cells[8] AS site_code, coalesce(len(cells) = 9 + len(elements), false) AS width_ok,
       CASE WHEN width_ok THEN cells[9 + element_no] END AS value_text,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(value_text AS INT) END AS reported
FROM (SELECT *, unnest(elements) AS data_element, generate_subscripts(elements, 1)::INT AS element_no FROM entries)
