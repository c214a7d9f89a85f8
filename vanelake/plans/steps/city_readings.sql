SELECT * FROM weather_readings WHERE city_name = 'London'
