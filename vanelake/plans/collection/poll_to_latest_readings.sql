SELECT city_name,
    row_number() OVER (
        PARTITION BY city_name
        ORDER BY answered_ms DESC, temperature_celsius NULLS LAST, weather_description NULLS LAST
    )::INT AS recency,
    temperature_celsius, weather_description,
    make_timestamp(answered_ms // 1000 * 1000000) AS event_time
FROM (
    SELECT body ->> '$.name' AS city_name,
        try_cast((body -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature_celsius,
        body ->> '$.weather[0].description' AS weather_description,
        answered_ms
    FROM successful_answers
)
WHERE city_name <> ''
QUALIFY recency <= 5
