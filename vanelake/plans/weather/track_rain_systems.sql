WITH RECURSIVE cells AS (
    SELECT city_name, event_hour, row_number() OVER (ORDER BY event_hour, city_name) AS cell
    FROM timed_readings SEMI JOIN located_places USING (city_name)
    WHERE weather_description ILIKE '%rain%'
    GROUP BY city_name, event_hour
), touches AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells a
    JOIN nearby_places p ON p.city_name = a.city_name
    JOIN cells b ON b.city_name = p.neighbour AND abs(a.event_hour - b.event_hour) <= 1
), origins (cell, origin) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT t.other, min(o.origin)
    FROM origins o
    JOIN touches t ON t.cell = o.cell
    JOIN recurring.origins known ON known.cell = t.other AND o.origin < known.origin
    GROUP BY 1
)
SELECT c.city_name, c.event_hour, f.event_hour AS origin_hour, f.city_name AS origin_city,
    count(*) OVER w AS system_cells, count(DISTINCT c.city_name) OVER w AS system_cities
FROM origins o
JOIN cells c ON c.cell = o.cell
JOIN cells f ON f.cell = o.origin
WINDOW w AS (PARTITION BY o.origin)
