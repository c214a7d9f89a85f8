SELECT a.city_name AS city_a, b.city_name AS city_b, count(*) AS n_hours,
    CASE WHEN max(a.mean_temp) - min(a.mean_temp) >= 1e-6
        AND max(b.mean_temp) - min(b.mean_temp) >= 1e-6
        THEN corr(a.mean_temp, b.mean_temp) END AS correlation
FROM nearby_places p
JOIN hourly_means a ON a.city_name = p.city_name
JOIN hourly_means b ON b.city_name = p.neighbour AND b.event_hour = a.event_hour
WHERE a.city_name < b.city_name
GROUP BY 1, 2
HAVING count(*) >= 48
