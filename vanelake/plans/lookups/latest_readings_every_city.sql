SELECT city_name,
    row_number() OVER (
        PARTITION BY city_name
        ORDER BY event_timestamp_ms DESC NULLS LAST, temperature_celsius NULLS LAST,
            weather_description NULLS LAST
    )::INT AS recency,
    temperature_celsius, weather_description, event_timestamp_ms
FROM weather_readings
WHERE city_name IS NOT NULL
QUALIFY recency <= 5
