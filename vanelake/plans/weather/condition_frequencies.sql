SELECT city_name, condition_group, count(*) AS n_listed,
    count(*) FILTER (condition_group = weather_main) AS n_first, count(*) / min(n_city) AS share
FROM (
    SELECT city_name, weather_main, count(*) OVER (PARTITION BY city_name) AS n_city,
        unnest(list_distinct(json_extract_string(doc, '$.weather[*].main'))) AS condition_group
    FROM fitting_messages
    WHERE city_name IS NOT NULL
)
GROUP BY city_name, condition_group
