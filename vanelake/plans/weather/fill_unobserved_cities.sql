WITH RECURSIVE valued (event_day, city_name, temperature_celsius, fill_round)
USING KEY (event_day, city_name) AS (
    SELECT event_day, city_name, mean_temp, 0
    FROM daily_means SEMI JOIN located_places USING (city_name)
    UNION ALL
    SELECT v.event_day, p.neighbour, avg(v.temperature_celsius), max(v.fill_round) + 1
    FROM recurring.valued v
    JOIN nearby_places p ON p.city_name = v.city_name
    ANTI JOIN recurring.valued known
        ON known.event_day = v.event_day AND known.city_name = p.neighbour
    GROUP BY 1, 2
)
SELECT * FROM valued
