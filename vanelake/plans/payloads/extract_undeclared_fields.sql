SELECT *
FROM (
    SELECT msg_partition, msg_offset,
        try_cast((doc -> '$.wind.gust')::VARCHAR AS DOUBLE) AS wind_gust,
        try_cast((doc -> '$.rain.1h')::VARCHAR AS DOUBLE) AS rain_1h,
        try_cast((doc -> '$.snow.1h')::VARCHAR AS DOUBLE) AS snow_1h,
        try_cast(coalesce(json_extract(doc, '$.uv.index'), json_extract(doc, '$.uv'))::VARCHAR
            AS DOUBLE)
            AS uv_index,
        CASE WHEN json_type(doc, '$.alerts') = 'ARRAY'
            THEN json_array_length(doc, '$.alerts')::INT END AS alert_count,
        CASE WHEN json_type(doc, '$.alerts[0].text') = 'VARCHAR'
            THEN doc ->> '$.alerts[0].text' END AS first_alert_text
    FROM message_documents
)
WHERE coalesce(wind_gust, rain_1h, snow_1h, uv_index, alert_count) IS NOT NULL
