SELECT city_name, event_day, count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(temp) AS mean_temp,
    CASE WHEN bool_and(later) THEN 'inserted' WHEN bool_or(later) THEN 'updated'
        ELSE 'unchanged' END
        AS last_action
FROM (
    SELECT *, epoch_us(processing_timestamp) > epoch_us(TIMESTAMP '2025-03-08 12:00:00') AS later
    FROM plausible_readings
)
GROUP BY city_name, event_day
