-- Every call, with its body as `document` if it is usable: status 200 and one well-formed JSON object.
SELECT *, document IS NOT NULL AS usable
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                   THEN body END AS document
    FROM api_responses
)
