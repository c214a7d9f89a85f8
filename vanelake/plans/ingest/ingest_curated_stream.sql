SELECT city_name, temperature_celsius, humidity_percent, wind_speed_mps, weather_description,
    event_timestamp_ms
FROM message_payloads
