SELECT city_name, count(*) AS n_rows,
    count(*) FILTER (
        temperature_celsius IS NULL OR humidity_percent IS NULL OR wind_speed_mps IS NULL
        OR weather_description IS NULL OR event_timestamp_ms IS NULL
    ) AS n_incomplete,
    count(*) FILTER (
        temperature_celsius NOT BETWEEN -90 AND 60 OR humidity_percent NOT BETWEEN 0 AND 100
        OR wind_speed_mps NOT BETWEEN 0 AND 120
    ) AS n_implausible,
    max(event_timestamp_ms) AS last_event_ms,
    ((max(event_timestamp_ms)::HUGEINT + 7200000) * 1000
        < (SELECT epoch_us(max(processing_timestamp)) FROM weather_readings)) IS NOT FALSE AS stale
FROM weather_readings
GROUP BY city_name
