SELECT msg_partition, msg_offset, nullif(city, '') AS city, ingestion_hour,
    len([t FOR t IN json_type(doc, '$.*') IF t <> 'NULL'])::INT AS n_members,
    CASE json_type(doc, '$.place.name') WHEN 'VARCHAR' THEN doc ->> '$.place.name' END
        AS place_name,
    CASE json_type(doc, '$.now.sky.text') WHEN 'VARCHAR' THEN doc ->> '$.now.sky.text' END
        AS sky_text,
    try_cast((doc -> '$.now.temp_c')::VARCHAR AS DOUBLE) AS now_temp_c,
    CASE json_type(doc, '$.now.is_day') WHEN 'BOOLEAN' THEN (doc ->> '$.now.is_day') = 'true' END
        AS is_day,
    main_temp,
    CASE json_type(doc, '$.main.temp') WHEN 'VARCHAR' THEN doc ->> '$.main.temp' END
        AS main_temp_text
FROM message_payloads WHERE doc IS NOT NULL
