SELECT event_day,
    CASE grouping(country, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
        AS level,
    country, city_name, count(*) AS n, count(DISTINCT city_name) AS n_cities,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM plausible_readings
LEFT JOIN city_directory USING (city_name)
GROUP BY event_day, ROLLUP (country, city_name)
