SELECT msg_partition, msg_offset, nullif(city, '') AS city, ingestion_hour, ingestion_timestamp_ms,
    name AS payload_name, main_temp AS temp, dt,
    try_cast((doc -> '$.wind.gust')::VARCHAR AS DOUBLE) AS wind_gust
FROM fitting_messages
