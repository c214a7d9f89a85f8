SELECT lower(name) AS column_name, min(load) AS first_load,
    count(DISTINCT (msg_partition, msg_offset)) FILTER (json_type(value) <> 'NULL')
        AS non_null_rows,
    (SELECT count(doc) FROM message_documents) AS table_rows
FROM (
    SELECT msg_partition, msg_offset,
        CASE WHEN epoch_us(msg_timestamp) < epoch_us(TIMESTAMP '2025-03-15') THEN 1 ELSE 2 END
            AS load,
        unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS value
    FROM message_documents
)
GROUP BY column_name
