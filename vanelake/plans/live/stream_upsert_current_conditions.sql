SELECT city_name, temperature_celsius, humidity_percent, wind_speed_mps, weather_description,
    event_timestamp_ms, msg_partition, msg_offset
FROM fitting_messages
WHERE city_name IS NOT NULL AND event_timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name ORDER BY event_timestamp_ms DESC, msg_partition DESC, msg_offset DESC
) = 1
