SELECT target_id, collector_id, city, cause, count(*) AS n_failed,
    max(requested_at) AS last_failed_at,
    coalesce(any_value(last_success) > last_failed_at, false) AS recovered
FROM poll_targets
JOIN (
    SELECT target_id, requested_at,
        max(requested_at) FILTER (succeeded) OVER (PARTITION BY target_id) AS last_success,
        CASE
            WHEN http_status IS NULL AND elapsed_ms >= 10000 THEN 'timeout'
            WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT succeeded THEN 'unusable_body'
        END AS cause
    FROM distinct_calls
) USING (target_id)
WHERE api_key <> '' AND cause IS NOT NULL
GROUP BY target_id, collector_id, city, cause
UNION ALL
SELECT target_id, collector_id, city, 'missing_key', 0, NULL, false
FROM poll_targets WHERE coalesce(api_key, '') = ''
