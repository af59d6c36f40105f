SELECT request_id, page_no, source_system, feed, subject, area_unit, period_code, count(*) OVER page AS calls,
       fetched_at, http_status,
       CASE WHEN http_status = 200 THEN 'malformed_body' WHEN http_status IS NULL THEN 'connection_failed'
            ELSE 'error_status' END AS reason
FROM {{judged_responses}}
WINDOW page AS (PARTITION BY request_id, page_no)
QUALIFY response_id = max(response_id) OVER page AND NOT bool_or(usable) OVER page
    AND error_text IS DISTINCT FROM 'timed out; asked for again in halves'
