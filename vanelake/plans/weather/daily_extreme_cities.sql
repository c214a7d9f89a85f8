SELECT event_day, 'warmest' AS extreme,
    row_number() OVER (PARTITION BY event_day ORDER BY max(temp) DESC, city_name)::INT AS city_rank,
    city_name, max(temp) AS temperature_celsius
FROM plausible_readings
GROUP BY event_day, city_name
QUALIFY city_rank <= 10
UNION ALL
SELECT event_day, 'coldest',
    row_number() OVER (PARTITION BY event_day ORDER BY min(temp), city_name)::INT AS city_rank,
    city_name, min(temp)
FROM plausible_readings
GROUP BY event_day, city_name
QUALIFY city_rank <= 10
