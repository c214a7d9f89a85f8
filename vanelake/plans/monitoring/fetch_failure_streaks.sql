WITH numbered AS (
    SELECT *, row_number() OVER w AS place, count(*) FILTER (succeeded) OVER w AS successes,
        lead(requested_at) OVER w AS next_at
    FROM distinct_calls
    WINDOW w AS (PARTITION BY target_id ORDER BY requested_at, response_id)
)
SELECT target_id, first(response_id ORDER BY place) AS first_response_id, count(*) AS n_failures,
    min(requested_at) AS started_at, max(requested_at) AS ended_at,
    last(http_status ORDER BY place) AS last_status, last(next_at ORDER BY place) AS recovered_at
FROM numbered
WHERE NOT succeeded
GROUP BY target_id, successes
HAVING count(*) >= 3
