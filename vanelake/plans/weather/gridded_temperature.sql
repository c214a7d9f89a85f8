WITH distances AS (
    SELECT city_name, grid_lat, grid_lon, 2 * 6371 * asin(sqrt(least(1,
        sin((lat - radians(grid_lat)) / 2) ** 2
        + cos(lat) * cos(radians(grid_lat)) * sin((lon - radians(grid_lon)) / 2) ** 2
    ))) AS km
    FROM (
        SELECT *, unnest(range(-180, 180))::INT AS grid_lon
        FROM (SELECT *, unnest(range(-89, 90))::INT AS grid_lat FROM located_places)
        WHERE abs(degrees(lat) - grid_lat) < 2
    )
)
SELECT event_day, grid_lat, grid_lon, count(*) AS n_cities,
    sum(mean_temp / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature_celsius
FROM daily_means
JOIN distances USING (city_name)
WHERE km <= 200
GROUP BY ALL
