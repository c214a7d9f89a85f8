SELECT 'property' AS kind, name, value, NULL::BIGINT AS n_rows
FROM (
    VALUES ('format-version', '2'), ('write.format.default', 'parquet'),
        ('write.target-file-size-bytes', '536870912')
) AS properties(name, value)
UNION ALL
SELECT 'column',
    unnest([
        'city_name', 'temperature_celsius', 'humidity_percent', 'wind_speed_mps',
        'weather_description', 'event_timestamp_ms', 'processing_timestamp'
    ]),
    unnest(['string', 'double', 'int', 'double', 'string', 'bigint', 'timestamp']),
    unnest([
        count(nullif(city_name, '')), count(temperature_celsius), count(humidity_percent),
        count(wind_speed_mps), count(weather_description), count(event_timestamp_ms),
        count(processing_timestamp)
    ])
FROM weather_readings
UNION ALL
SELECT 'partitioning', 'city_name', NULL, NULL
UNION ALL
SELECT 'compression', 'gzip', NULL, count(*) FROM weather_readings HAVING count(*) > 0
