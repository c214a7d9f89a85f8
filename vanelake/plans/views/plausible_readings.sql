-- The timed readings with a plausible temperature.
SELECT *, temperature_celsius AS temp FROM timed_readings
WHERE temperature_celsius BETWEEN -90 AND 60
