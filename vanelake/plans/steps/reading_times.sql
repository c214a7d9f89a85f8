SELECT city_name, event_timestamp_ms,
    CASE WHEN event_timestamp_ms BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp(event_timestamp_ms // 1000 * 1000000) END AS event_time
FROM weather_readings
