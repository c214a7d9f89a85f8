SELECT city_name, ms // 3600000 - (ms % 3600000 < 0)::INT AS event_hour, count(*) AS n_rows,
    count(temp) AS n_temp, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp,
    avg(humidity_percent) FILTER (humidity_percent BETWEEN 0 AND 100) AS mean_humidity,
    max(wind_speed_mps) FILTER (wind_speed_mps BETWEEN 0 AND 120) AS max_wind
FROM (
    SELECT *, event_timestamp_ms AS ms,
        CASE WHEN temperature_celsius BETWEEN -90 AND 60 THEN temperature_celsius END AS temp
    FROM (SELECT * FROM weather_readings UNION ALL BY NAME SELECT * FROM legacy_readings)
)
WHERE ms < epoch_ms(TIMESTAMP '2025-03-08')
GROUP BY 1, 2
