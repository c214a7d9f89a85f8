SELECT city_name, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n
FROM (
    SELECT *, count(*) FILTER (pause > 5400000) OVER (PARTITION BY city_name ORDER BY ms) AS episode
    FROM (
        SELECT city_name, ms,
            ms::HUGEINT - lag(ms) OVER (PARTITION BY city_name ORDER BY ms) AS pause
        FROM timed_readings
        WHERE weather_description ILIKE '%rain%'
    )
)
GROUP BY city_name, episode
