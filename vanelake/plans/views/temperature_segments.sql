-- Each city's mean temperature per instant, with the following one.
SELECT *, lead(ms) OVER w AS next_ms, lead(temp) OVER w AS next_temp
FROM (
    SELECT city_name, event_day, ms::HUGEINT AS ms, avg(temp) AS temp
    FROM plausible_readings GROUP BY ALL
)
WINDOW w AS (PARTITION BY city_name ORDER BY ms)
