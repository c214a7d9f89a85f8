-- The readings with a city and a time.
SELECT *,
    event_timestamp_ms AS ms,
    ms // 3600000 - (ms % 3600000 < 0)::INT AS event_hour,
    ms // 86400000 - (ms % 86400000 < 0)::INT AS event_day
FROM weather_readings
WHERE city_name IS NOT NULL AND event_timestamp_ms IS NOT NULL
