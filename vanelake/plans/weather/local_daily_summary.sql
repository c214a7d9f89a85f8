SELECT city_name, (local_ms // 86400000 - (local_ms % 86400000 < 0)::INT)::BIGINT AS local_day,
    count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp,
    first(ms ORDER BY temp DESC, ms) AS max_temp_ms,
    avg(humidity_percent) FILTER (humidity_percent BETWEEN 0 AND 100) AS mean_humidity,
    max(wind_speed_mps) FILTER (wind_speed_mps BETWEEN 0 AND 120) AS max_wind
FROM (
    SELECT *, ms + coalesce(utc_offset_seconds, 0)::HUGEINT * 1000 AS local_ms
    FROM plausible_readings
    LEFT JOIN city_directory USING (city_name)
)
GROUP BY 1, 2
