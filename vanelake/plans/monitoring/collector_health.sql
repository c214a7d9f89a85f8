SELECT collector_id, count(*) AS n_calls,
    count(*) FILTER (http_status IS NULL AND elapsed_ms >= 10000) AS n_timeouts,
    count(*) FILTER (http_status IS NULL AND elapsed_ms < 10000) AS n_unreachable,
    count(*) FILTER (http_status >= 400) AS n_http_errors,
    count(*) FILTER (succeeded) AS n_usable,
    count(*) FILTER (http_status < 400 AND NOT succeeded) AS n_unusable,
    avg(elapsed_ms) AS mean_elapsed_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 95 + 99) // 100] AS p95_elapsed_ms
FROM distinct_calls
LEFT JOIN poll_targets USING (target_id)
GROUP BY collector_id
