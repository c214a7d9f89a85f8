SELECT target_id, t.city, coalesce(attempts, 0)::INT AS attempts,
    CASE WHEN succeeded THEN 'service' WHEN doc IS NOT NULL THEN 'last_known' ELSE 'none' END
        AS source,
    CASE WHEN succeeded THEN body ELSE doc END AS payload
FROM poll_targets t
LEFT JOIN (
    SELECT target_id, attempts, succeeded, body
    FROM (
        SELECT *, count(*) OVER (PARTITION BY target_id) AS available,
            row_number() OVER (PARTITION BY target_id ORDER BY requested_at, response_id)
                AS attempts
        FROM distinct_calls
    )
    WHERE target_id IN (SELECT target_id FROM poll_targets WHERE api_key <> '')
        AND (attempts IN (4, available) OR (http_status <> 429 AND http_status < 500))
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY attempts) = 1
) USING (target_id)
LEFT JOIN (
    SELECT city, doc FROM message_documents WHERE len(json_keys(doc)) > 0
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
) known ON known.city = t.city
