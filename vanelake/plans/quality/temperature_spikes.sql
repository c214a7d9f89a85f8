SELECT DISTINCT city_name, event_timestamp_ms, temperature_celsius,
    median(temp) OVER w AS block_median, temp - block_median AS deviation
FROM plausible_readings
WINDOW w AS (PARTITION BY city_name, ms // 10800000 - (ms % 10800000 < 0)::INT)
QUALIFY count(*) OVER w >= 3 AND round(abs(deviation), 6) > 8
