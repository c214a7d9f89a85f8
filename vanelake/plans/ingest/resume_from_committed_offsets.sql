SELECT m.msg_partition, msg_offset, city_name, temperature_celsius, humidity_percent,
    wind_speed_mps, weather_description, event_timestamp_ms
FROM message_payloads m
LEFT JOIN latest_commits c ON c.msg_partition = m.msg_partition AND consumer = 'curated_stream'
WHERE committed_offset IS NULL OR msg_offset > committed_offset
