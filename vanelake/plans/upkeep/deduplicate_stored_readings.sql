SELECT * EXCLUDE (processing_timestamp), min(processing_timestamp) AS processing_timestamp,
    count(*) AS copies
FROM weather_readings
WHERE event_timestamp_ms IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT *, 1 AS copies FROM weather_readings WHERE event_timestamp_ms IS NULL
