SELECT nullif(city_name, '') AS city_name, count(*) AS n_rows FROM weather_readings GROUP BY 1
