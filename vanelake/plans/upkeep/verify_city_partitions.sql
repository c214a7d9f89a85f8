SELECT nullif(city_name, '') AS city_name, count(*) AS n_rows,
    min(event_timestamp_ms) AS min_event_ms, max(event_timestamp_ms) AS max_event_ms
FROM weather_readings
GROUP BY 1
