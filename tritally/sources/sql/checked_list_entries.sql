-- Every entry of each metadata request's answer, with its violations; null if it has none.
WITH answers AS (
    SELECT *, json_extract(json_extract(document, kind), '$[*]') AS items FROM {{landed_lists}} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY source_system, kind, request_id ORDER BY response_id DESC) = 1
), entries AS (
    SELECT source_system, kind, response_id, entry_no, entry ->> 'id' AS entry_id,
           entry ->> 'name' AS entry_name, entry ->> 'shortName' AS short_name,
           CASE WHEN kind = 'organisationUnits' THEN entry ->> 'code' END AS unit_code,
           concat_ws(',',
               CASE WHEN entry_id IS NULL OR entry_name IS NULL THEN 'missing' END,
               CASE WHEN greatest(length(entry_id), length(entry_name), length(short_name), length(unit_code))
                         > 255 THEN 'length' END) AS faults
    FROM (SELECT source_system, kind, response_id, unnest(items) AS entry,
                 generate_subscripts(items, 1)::INT AS entry_no
          FROM answers)
)
SELECT * EXCLUDE (faults),
       CASE WHEN faults <> '' THEN faults WHEN row_number() OVER same_id > 1 THEN 'repeated' END AS violations
FROM entries
WINDOW same_id AS (PARTITION BY source_system, kind, entry_id, faults ORDER BY response_id, entry_no)
