-- Every value inside every payload, with its path, the paths above it and its JSON type.
WITH RECURSIVE walk AS (
    SELECT msg_partition, msg_offset, msg_timestamp, NULL::VARCHAR AS path, []::VARCHAR[] AS above,
        false AS in_array, doc::JSON AS value
    FROM message_documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT msg_partition, msg_offset, msg_timestamp,
        CASE WHEN is_array THEN path || '[]' ELSE concat_ws('.', path, name) END,
        list_append(above, path), in_array OR is_array, child
    FROM (
        SELECT *, json_type(value) = 'ARRAY' AS is_array, unnest(json_keys(value)) AS name,
            unnest(CASE json_type(value)
                WHEN 'ARRAY' THEN list_append(json_extract(value, '$[*]'), 'null'::JSON)
                WHEN 'OBJECT' THEN json_extract(value, '$.*')
            END) AS child
        FROM walk
    )
)
SELECT * EXCLUDE (value), coalesce(json_type(value), 'NULL') AS json_kind,
    try_cast(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT) IS NOT NULL AS is_bigint
FROM walk WHERE path IS NOT NULL
