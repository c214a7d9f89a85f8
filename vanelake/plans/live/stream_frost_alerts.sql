SELECT city_name, min(ms) AS opened_ms, next_thaw AS closed_ms, min(temp) AS min_temp
FROM (
    SELECT *, min(ms) FILTER (temp > 2) OVER (PARTITION BY city_name ORDER BY ms DESC) AS next_thaw
    FROM (SELECT city_name, ms, min(temp) AS temp FROM plausible_readings GROUP BY ALL)
)
WHERE temp <= 0
GROUP BY city_name, next_thaw
