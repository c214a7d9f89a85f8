SELECT city_name, ms::BIGINT AS grid_ms, temp AS temperature_celsius, false AS interpolated
FROM temperature_segments
WHERE ms % 300000 = 0
UNION ALL
SELECT city_name, grid_ms::BIGINT, temp + (next_temp - temp) * (grid_ms - ms) / (next_ms - ms), true
FROM (
    SELECT *, (ms // 300000 + unnest(range(20))) * 300000 AS grid_ms
    FROM temperature_segments
    WHERE next_ms - ms <= 5400000
)
WHERE grid_ms > ms AND grid_ms < next_ms
