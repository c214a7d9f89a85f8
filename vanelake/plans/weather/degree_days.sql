SELECT city_name, day AS event_day, sum(held)::BIGINT AS covered_ms,
    sum(held / 86400000 * greatest(18 - temp, 0)) AS heating_degree_days,
    sum(held / 86400000 * greatest(temp - 18, 0)) AS cooling_degree_days
FROM (
    SELECT *, least(next_ms, ms + 5400000, (day::HUGEINT + 1) * 86400000)
        - greatest(ms, day::HUGEINT * 86400000) AS held
    FROM (SELECT *, unnest([event_day, event_day + 1]) AS day FROM temperature_segments)
    WHERE next_ms IS NOT NULL
)
WHERE held > 0
GROUP BY city_name, day
