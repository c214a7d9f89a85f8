SELECT nullif(city_name, '') AS city_name, new_temp AS temperature_celsius,
    new_humidity AS humidity_percent, new_wind AS wind_speed_mps, weather_description,
    new_ms AS event_timestamp_ms, processing_timestamp, corrected
FROM (
    SELECT *,
        CASE
            WHEN temperature_celsius BETWEEN 183.15 AND 333.15 THEN temperature_celsius - 273.15
            WHEN temperature_celsius BETWEEN -90 AND 60 THEN temperature_celsius
        END AS new_temp,
        CASE WHEN humidity_percent BETWEEN 0 AND 100 THEN humidity_percent END AS new_humidity,
        CASE WHEN wind_speed_mps BETWEEN 0 AND 120 THEN wind_speed_mps END AS new_wind,
        CASE
            WHEN event_timestamp_ms BETWEEN 1000000000 AND 9999999999 THEN event_timestamp_ms * 1000
            ELSE event_timestamp_ms
        END AS new_ms,
        new_temp IS DISTINCT FROM temperature_celsius
            OR new_humidity IS DISTINCT FROM humidity_percent
            OR new_wind IS DISTINCT FROM wind_speed_mps
            OR new_ms IS DISTINCT FROM event_timestamp_ms AS corrected
    FROM weather_readings
)
