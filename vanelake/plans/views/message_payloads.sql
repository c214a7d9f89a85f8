-- Every message with its leaves, its curated columns and the reason for rejecting it, if any.
SELECT *,
    nullif(name, '') AS city_name,
    main_temp AS temperature_celsius,
    main_humidity AS humidity_percent,
    wind_speed AS wind_speed_mps,
    ingestion_timestamp_ms AS event_timestamp_ms,
    ingestion_timestamp_ms // 3600000 - (ingestion_timestamp_ms % 3600000 < 0)::INT
        AS ingestion_hour,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(text, '[[:space:]]*') THEN 'empty_value'
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN NOT (containers_fit AND numbers_fit) THEN 'type_mismatch'
    END AS reason
FROM (
    SELECT *,
        coalesce(json_type(doc, '$.weather'), 'NULL') IN ('ARRAY', 'NULL')
        AND list_has_all(
            ['OBJECT', 'NULL'],
            json_type(doc, ['$.coord', '$.main', '$.wind', '$.clouds', '$.sys'])
                || json_type(doc, '$.weather[*]')
        ) AS containers_fit,
        numbers_sent = list_count([
            coord_lon, coord_lat, weather_id, main_temp, main_feels_like, main_temp_min,
            main_temp_max, main_pressure, main_humidity, visibility, wind_speed, wind_deg,
            clouds_all, dt, sys_type, sys_id, sys_sunrise, sys_sunset, timezone, id, cod,
            ingestion_timestamp_ms
        ])
        AND len([
            t FOR t IN json_extract(doc, '$.weather[*].id')::VARCHAR[]
            IF t <> 'null' AND try_cast(regexp_extract(t, '^-?\d+$') AS INT) IS NULL
        ]) = 0 AS numbers_fit
    FROM message_leaves
)
