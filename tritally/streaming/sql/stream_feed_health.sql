SELECT source_system, feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status IS NULL OR http_status <> 200) AS failed_calls,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status = 200 AND NOT usable) AS bad_bodies,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM {{judged_responses}} GROUP BY ALL
