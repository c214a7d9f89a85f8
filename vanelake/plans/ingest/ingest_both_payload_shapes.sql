SELECT msg_partition, msg_offset, 'declared' AS shape, city_name, temperature_celsius,
    humidity_percent, wind_speed_mps, weather_description, event_timestamp_ms
FROM message_payloads
WHERE doc IS NOT NULL AND json_type(doc, '$.place') IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT msg_partition, msg_offset, 'second', nullif(doc ->> '$.place.name', ''),
    try_cast((doc -> '$.now.temp_c')::VARCHAR AS DOUBLE),
    try_cast(regexp_extract((doc -> '$.now.humidity')::VARCHAR, '^-?\d+$') AS INT),
    try_cast((doc -> '$.now.wind_kph')::VARCHAR AS DOUBLE) / 3.6,
    doc ->> '$.now.sky.text', event_timestamp_ms
FROM message_payloads
WHERE json_type(doc, '$.place') = 'OBJECT'
