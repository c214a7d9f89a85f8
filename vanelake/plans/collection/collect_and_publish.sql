SELECT 'observations' AS topic, t.city, answered_ms AS ingestion_timestamp_ms,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS payload_name,
    len(list_distinct(json_keys(body) || ['ingestion_timestamp_ms']))::INT AS member_count
FROM successful_answers
JOIN poll_targets t USING (target_id)
WHERE api_key <> ''
