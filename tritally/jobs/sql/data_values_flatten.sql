WITH entries AS (
    SELECT response_id, fetched_at, source_system, unnest(items) AS entry,
           generate_subscripts(items, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.dataValues[*]') AS items FROM {{judged_responses}}
          WHERE feed = 'data_values')
), timed AS (
    SELECT *, [
        TRY_CAST(regexp_extract(text, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:?\d\d)?$', 1)
                 AS TIMESTAMP)
        FOR text IN [entry ->> 'created', entry ->> 'lastUpdated']] AS times
    FROM entries
)
SELECT response_id, entry_no, fetched_at, source_system, entry ->> 'dataElement' AS data_element,
       entry ->> 'orgUnit' AS org_unit, entry ->> 'period' AS period_code,
       entry ->> 'categoryOptionCombo' AS category_combo, entry ->> 'attributeOptionCombo' AS attribute_combo,
       entry ->> 'value' AS value_text, entry ->> 'storedBy' AS stored_by,
       times[1] AS created, times[2] AS last_updated,
       CASE WHEN json_type(entry, 'followup') = 'BOOLEAN' THEN (entry ->> 'followup') = 'true' END AS followup,
       entry ->> 'comment' AS comment_text
FROM timed
