SELECT city_name, min(ms) AS start_ms, max(ms) AS end_ms, description, count(*) AS n_times,
    lead(description) OVER (PARTITION BY city_name ORDER BY min(ms)) AS next_description
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY ms)
        - row_number() OVER (PARTITION BY city_name, description ORDER BY ms) AS run
    FROM (
        SELECT city_name, ms, min(lower(trim(weather_description, ' '))) AS description
        FROM timed_readings
        WHERE trim(weather_description, ' ') <> ''
        GROUP BY ALL
    )
)
GROUP BY city_name, description, run
