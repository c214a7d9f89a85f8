SELECT city_name, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_times,
    temp AS temperature_celsius
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY ms)
        - row_number() OVER (PARTITION BY city_name, temp ORDER BY ms) AS run
    FROM (SELECT city_name, ms, max(temp) AS temp FROM plausible_readings GROUP BY ALL)
)
GROUP BY city_name, temp, run
HAVING count(*) >= 4 AND max(ms)::HUGEINT - min(ms) >= 10800000
