SELECT msg_partition, msg_offset, violations = '' AS accepted, violations
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'city' END,
        CASE WHEN (main_temp BETWEEN -90 AND 60) IS NOT TRUE THEN 'temperature' END,
        CASE WHEN main_humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN wind_speed NOT BETWEEN 0 AND 120 THEN 'wind' END,
        CASE WHEN (abs(event_timestamp_ms::HUGEINT * 1000 - epoch_us(msg_timestamp))
            <= 86400000000) IS NOT TRUE THEN 'time' END
    ) AS violations
    FROM message_payloads
)
