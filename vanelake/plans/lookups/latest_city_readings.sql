SELECT city_name, temperature_celsius, weather_description,
    CASE WHEN event_timestamp_ms BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp(event_timestamp_ms // 1000 * 1000000) END AS event_time
FROM weather_readings
WHERE city_name = 'London'
ORDER BY event_timestamp_ms DESC NULLS LAST, temperature_celsius NULLS LAST,
    weather_description NULLS LAST
LIMIT 5
