-- Each extract read page by page, until a page is short or has no answer.
WITH RECURSIVE answers AS (
    SELECT request_id, page_no, coalesce(json_array_length(document, '$.extract'), 0)::BIGINT AS size,
           page_size IS NULL OR size < page_size AS is_short
    FROM {{judged_responses}} WHERE feed = 'extract' AND usable
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY response_id DESC) = 1
), walk AS (
    SELECT * FROM answers WHERE page_no = 1
    UNION ALL
    SELECT a.* FROM walk w JOIN answers a ON a.request_id = w.request_id AND a.page_no = w.page_no + 1
    WHERE NOT w.is_short
)
SELECT request_id, CASE WHEN bool_or(is_short) THEN 'complete' ELSE 'broken' END AS outcome,
       count(page_no)::INT AS pages_read, coalesce(sum(size), 0)::BIGINT AS entries,
       coalesce(sum(size) FILTER (page_no > 1), 0)::BIGINT AS beyond_first_page
FROM (SELECT DISTINCT request_id FROM api_responses WHERE feed = 'extract') LEFT JOIN walk USING (request_id)
GROUP BY request_id
