SELECT city_name, ms AS gap_start_ms,
    lead(ms) OVER (PARTITION BY city_name ORDER BY ms) AS gap_end_ms,
    ((gap_end_ms::HUGEINT - ms) // 300000 - 1)::BIGINT AS missed_polls
FROM timed_readings
QUALIFY gap_end_ms::HUGEINT - ms > 5400000
