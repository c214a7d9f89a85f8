SELECT msg_partition, msg_offset, city, coord_lon, coord_lat, weather_count, weather_id,
    weather_main, weather_description, weather_icon, base, main_temp, main_feels_like,
    main_temp_min, main_temp_max, main_pressure, main_humidity, visibility, wind_speed, wind_deg,
    clouds_all, dt, sys_type, sys_id, sys_country, sys_sunrise, sys_sunset, timezone, id, name, cod,
    ingestion_timestamp_ms
FROM message_leaves
