WITH retried AS (
    SELECT msg_partition, msg_offset, doc,
        containers_fit
        AND len([
            t FOR t IN json_extract_string(doc, [
                '$.coord.lon', '$.coord.lat', '$.main.temp', '$.main.feels_like',
                '$.main.temp_min', '$.main.temp_max', '$.wind.speed'
            ]) IF NOT regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
        ] || [
            t FOR t IN json_extract_string(doc, '$.weather[*].id') || json_extract_string(doc, [
                '$.main.pressure', '$.main.humidity', '$.visibility', '$.wind.deg',
                '$.clouds.all', '$.sys.type', '$.timezone', '$.cod'
            ]) IF t <> '-0' AND t <> coalesce(try_cast(t AS INT)::VARCHAR, '0')
        ] || [
            t FOR t IN json_extract_string(doc, [
                '$.dt', '$.sys.id', '$.sys.sunrise', '$.sys.sunset', '$.id',
                '$.ingestion_timestamp_ms'
            ]) IF t <> '-0' AND t <> coalesce(try_cast(t AS BIGINT)::VARCHAR, '0')
        ]) = 0 AS fits
    FROM message_payloads
    WHERE reason = 'type_mismatch'
)
SELECT msg_partition, msg_offset, CASE WHEN fits THEN 'recovered' ELSE 'rejected' END AS status,
    nullif(repaired ->> '$.name', '') AS city_name,
    (repaired ->> '$.main.temp')::DOUBLE AS temperature_celsius,
    (repaired ->> '$.main.humidity')::INT AS humidity_percent,
    (repaired ->> '$.wind.speed')::DOUBLE AS wind_speed_mps,
    repaired ->> '$.weather[0].description' AS weather_description,
    (repaired ->> '$.ingestion_timestamp_ms')::BIGINT AS event_timestamp_ms
FROM (SELECT *, CASE WHEN fits THEN doc END AS repaired FROM retried)
