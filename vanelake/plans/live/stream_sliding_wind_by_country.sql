SELECT country, try((slide - back) * 600000) AS window_start_ms, count(*) AS n,
    avg(wind_speed) AS mean_wind, max(wind_speed) AS max_wind
FROM (
    SELECT name, wind_speed, unnest([0, 1, 2]) AS back,
        event_timestamp_ms // 600000 - (event_timestamp_ms % 600000 < 0)::INT AS slide
    FROM fitting_messages
    WHERE event_timestamp_ms IS NOT NULL AND wind_speed BETWEEN 0 AND 120
)
LEFT JOIN city_directory ON city_name = name
GROUP BY 1, 2
