SELECT msg_partition, msg_offset, ingestion_timestamp_ms, ingestion_hour, dt, main_temp AS temp,
    main_pressure AS pressure, visibility
FROM fitting_messages
WHERE city = 'London'
    AND ingestion_timestamp_ms >= epoch_ms(TIMESTAMP '2025-03-14 22:30:00')
    AND ingestion_timestamp_ms < epoch_ms(TIMESTAMP '2025-03-15 00:15:00')
