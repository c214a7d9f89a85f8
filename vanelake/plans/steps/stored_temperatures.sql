SELECT city_name, event_timestamp_ms, temperature_celsius FROM weather_readings
