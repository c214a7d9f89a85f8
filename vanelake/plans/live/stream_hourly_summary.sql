SELECT city_name, ingestion_hour AS event_hour, count(*) AS n, min(main_temp) AS min_temp,
    max(main_temp) AS max_temp, avg(main_temp) AS mean_temp
FROM fitting_messages
WHERE city_name IS NOT NULL AND ingestion_hour IS NOT NULL AND main_temp BETWEEN -90 AND 60
GROUP BY ALL
