WITH observations AS (
    SELECT id AS city_id, sys_id AS station_id, dt, max(main_pressure) AS pressure
    FROM fitting_messages
    WHERE id IS NOT NULL AND sys_id IS NOT NULL AND dt IS NOT NULL AND main_pressure IS NOT NULL
    GROUP BY ALL
)
SELECT o.*, max(e.dt) AS earlier_dt,
    o.pressure::BIGINT - arg_max(e.pressure, e.dt) AS pressure_change
FROM observations o
LEFT JOIN observations e ON e.city_id = o.city_id AND e.station_id = o.station_id
    AND o.dt::HUGEINT - e.dt BETWEEN 10800 AND 12600
GROUP BY o.city_id, o.station_id, o.dt, o.pressure
