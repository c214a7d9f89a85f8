SELECT * FROM weather_readings
WHERE epoch_us(processing_timestamp) <= epoch_us(TIMESTAMP '2025-03-08 12:00:00')
