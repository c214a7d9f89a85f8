SELECT processing_timestamp, row_number() OVER w AS batch_no, count(*) AS n_rows,
    (sum(count(*)) OVER w)::BIGINT AS table_rows,
    count(*) FILTER (
        coalesce(city_name, weather_description) IS NULL
        AND coalesce(temperature_celsius, humidity_percent, wind_speed_mps, event_timestamp_ms)
            IS NULL
    ) AS n_blank,
    count(*) FILTER (event_timestamp_ms < batch_ms - 300000) AS n_late,
    batch_ms - lag(batch_ms) OVER w AS since_previous_ms
FROM (
    SELECT *, floor(epoch_us(processing_timestamp) / 1000)::BIGINT AS batch_ms FROM weather_readings
)
GROUP BY processing_timestamp, batch_ms
WINDOW w AS (ORDER BY processing_timestamp)
