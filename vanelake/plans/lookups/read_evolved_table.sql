SELECT * FROM weather_readings
UNION ALL BY NAME
SELECT * FROM legacy_readings
