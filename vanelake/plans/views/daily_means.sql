-- Each city's mean temperature per day.
SELECT city_name, event_day, avg(temp) AS mean_temp FROM plausible_readings GROUP BY ALL
