-- Each place with every place within 150 km, itself included, by trying them all.
SELECT a.city_name, b.city_name AS neighbour
FROM located_places a
JOIN located_places b ON 2 * 6371 * asin(sqrt(least(1,
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
))) <= 150
