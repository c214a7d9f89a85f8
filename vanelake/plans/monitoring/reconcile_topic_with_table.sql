SELECT city_name, count(*) AS n_readings, count(*) FILTER (is_stored) AS n_stored,
    count(*) FILTER (NOT is_stored) AS n_missing,
    max(event_timestamp_ms) FILTER (is_stored) AS last_stored_ms,
    min(event_timestamp_ms) FILTER (NOT is_stored) AS first_missing_ms
FROM (
    SELECT DISTINCT city_name, event_timestamp_ms, EXISTS (
        SELECT 1 FROM weather_readings r
        WHERE r.city_name = m.city_name AND r.event_timestamp_ms = m.event_timestamp_ms
    ) AS is_stored
    FROM message_payloads m
    WHERE city_name IS NOT NULL AND event_timestamp_ms IS NOT NULL
)
GROUP BY city_name
