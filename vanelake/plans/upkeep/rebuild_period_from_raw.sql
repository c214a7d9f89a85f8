SELECT nullif(city_name, '') AS city_name, temperature_celsius, humidity_percent, wind_speed_mps,
    weather_description, event_timestamp_ms, rebuilt
FROM (
    SELECT *, false AS rebuilt FROM weather_readings
    UNION ALL BY NAME
    SELECT *, true AS rebuilt FROM fitting_messages
)
WHERE rebuilt = coalesce(
    event_timestamp_ms >= epoch_ms(TIMESTAMP '2025-03-14 21:00:00')
        AND event_timestamp_ms < epoch_ms(TIMESTAMP '2025-03-15 03:00:00'),
    false
)
