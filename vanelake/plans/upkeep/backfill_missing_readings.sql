SELECT city_name, temperature_celsius, humidity_percent, wind_speed_mps, weather_description,
    event_timestamp_ms
FROM fitting_messages
ANTI JOIN weather_readings USING (city_name, event_timestamp_ms)
WHERE city_name IS NOT NULL AND event_timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name, event_timestamp_ms ORDER BY msg_partition, msg_offset
) = 1
