-- Every message with the leaves of the declared schema. Numbers are cast from their JSON text,
-- which fails for quoted ones.
SELECT * EXCLUDE (reals, integers),
    try_cast(reals[1] AS DOUBLE) AS coord_lon,
    try_cast(reals[2] AS DOUBLE) AS coord_lat,
    CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
        THEN json_array_length(doc, '$.weather')::INT END AS weather_count,
    try_cast(integers[1] AS INT) AS weather_id,
    doc ->> '$.weather[0].main' AS weather_main,
    doc ->> '$.weather[0].description' AS weather_description,
    doc ->> '$.weather[0].icon' AS weather_icon,
    doc ->> '$.base' AS base,
    try_cast(reals[3] AS DOUBLE) AS main_temp,
    try_cast(reals[4] AS DOUBLE) AS main_feels_like,
    try_cast(reals[5] AS DOUBLE) AS main_temp_min,
    try_cast(reals[6] AS DOUBLE) AS main_temp_max,
    try_cast(integers[2] AS INT) AS main_pressure,
    try_cast(integers[3] AS INT) AS main_humidity,
    try_cast(integers[4] AS INT) AS visibility,
    try_cast(reals[7] AS DOUBLE) AS wind_speed,
    try_cast(integers[5] AS INT) AS wind_deg,
    try_cast(integers[6] AS INT) AS clouds_all,
    try_cast(integers[7] AS BIGINT) AS dt,
    try_cast(integers[8] AS INT) AS sys_type,
    try_cast(integers[9] AS BIGINT) AS sys_id,
    doc ->> '$.sys.country' AS sys_country,
    try_cast(integers[10] AS BIGINT) AS sys_sunrise,
    try_cast(integers[11] AS BIGINT) AS sys_sunset,
    try_cast(integers[12] AS INT) AS timezone,
    try_cast(integers[13] AS BIGINT) AS id,
    doc ->> '$.name' AS name,
    try_cast(integers[14] AS INT) AS cod,
    try_cast(integers[15] AS BIGINT) AS ingestion_timestamp_ms,
    len([t FOR t IN reals || integers IF t <> 'null']) AS numbers_sent
FROM (
    SELECT *,
        json_extract(doc, [
            '$.coord.lon', '$.coord.lat', '$.main.temp', '$.main.feels_like', '$.main.temp_min',
            '$.main.temp_max', '$.wind.speed'
        ])::VARCHAR[] AS reals,
        [regexp_extract(t::VARCHAR, '^(-?\d+|null)$') FOR t IN json_extract(doc, [
            '$.weather[0].id', '$.main.pressure', '$.main.humidity', '$.visibility', '$.wind.deg',
            '$.clouds.all', '$.dt', '$.sys.type', '$.sys.id', '$.sys.sunrise', '$.sys.sunset',
            '$.timezone', '$.id', '$.cod', '$.ingestion_timestamp_ms'
        ])] AS integers
    FROM message_documents
)
