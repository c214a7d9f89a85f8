SELECT own.city_name, own.event_hour, own.mean_temp, count(other.mean_temp) AS n_neighbours,
    median(other.mean_temp) AS neighbour_median
FROM hourly_means own
JOIN nearby_places p ON p.city_name = own.city_name
LEFT JOIN hourly_means other ON other.city_name = p.neighbour
    AND other.event_hour = own.event_hour AND other.city_name <> own.city_name
GROUP BY ALL
