WITH states AS (
    SELECT id AS city_id, dt, sys_country AS country, coord_lat AS latitude,
        coord_lon AS longitude, timezone AS utc_offset_seconds,
        (sys_country, coord_lat, coord_lon, timezone) AS state
    FROM fitting_messages
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY msg_partition DESC, msg_offset DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY city_id ORDER BY dt)
)
SELECT city_id, (row_number() OVER w)::INT AS version, country, latitude, longitude,
    utc_offset_seconds, dt AS valid_from, lead(dt) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY city_id ORDER BY dt)
