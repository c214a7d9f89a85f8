SELECT path,
    CASE
        WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_kind = 'VARCHAR' THEN 'string'
        ELSE lower(json_kind)
    END AS kind,
    count(DISTINCT (msg_partition, msg_offset)) AS n_messages,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    path IN (
        'coord', 'coord.lon', 'coord.lat', 'weather', 'base', 'main', 'main.temp',
        'main.feels_like', 'main.temp_min', 'main.temp_max', 'main.pressure', 'main.humidity',
        'visibility', 'wind', 'wind.speed', 'wind.deg', 'clouds', 'clouds.all', 'dt', 'sys',
        'sys.type', 'sys.id', 'sys.country', 'sys.sunrise', 'sys.sunset', 'timezone', 'id', 'name',
        'cod', 'ingestion_timestamp_ms'
    ) AS declared
FROM payload_values
WHERE NOT in_array
GROUP BY path, kind
