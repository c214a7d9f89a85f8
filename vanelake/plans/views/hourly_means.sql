-- Each city's mean temperature per hour.
SELECT city_name, event_hour, avg(temp) AS mean_temp FROM plausible_readings GROUP BY ALL
