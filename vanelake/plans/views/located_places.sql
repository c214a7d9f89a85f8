-- The places with valid coordinates, in radians.
SELECT city_name, radians(latitude) AS lat, radians(longitude) AS lon FROM city_directory
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
