-- Which copy is kept depends on the batches, so its position is left out.
SELECT DISTINCT ON (msg_key, msg_value) city_name, temperature_celsius, humidity_percent,
    wind_speed_mps, weather_description, event_timestamp_ms
FROM fitting_messages
WHERE event_timestamp_ms IS NOT NULL
