SELECT city_name,
    CASE WHEN wind_speed = 0 THEN 'calm'
        ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_deg + 22) // 45 + 1]
    END AS direction,
    count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share,
    avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM fitting_messages
WHERE city_name IS NOT NULL AND wind_speed BETWEEN 0 AND 120 AND wind_deg BETWEEN 0 AND 360
GROUP BY city_name, direction
