SELECT DISTINCT ON (city_name, ms) city_name, event_timestamp_ms, count(*) OVER w AS n,
    min(temp) OVER w AS min_temp, max(temp) OVER w AS max_temp, avg(temp) OVER w AS mean_temp
FROM plausible_readings
WINDOW w AS (
    PARTITION BY city_name ORDER BY ms::HUGEINT RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW
)
