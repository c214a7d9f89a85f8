SELECT city_name AS city, city_name,
    CASE WHEN isfinite(temperature_celsius) THEN temperature_celsius END AS temperature_celsius,
    humidity_percent,
    CASE WHEN isfinite(wind_speed_mps) THEN wind_speed_mps END AS wind_speed_mps,
    weather_description, event_timestamp_ms
FROM weather_readings
