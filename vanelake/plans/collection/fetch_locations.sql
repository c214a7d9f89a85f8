SELECT target_id, city, CASE WHEN error IS NULL THEN body END AS payload, error
FROM (
    SELECT target_id, t.city, body,
        CASE
            WHEN coalesce(api_key, '') = '' THEN 'missing_key'
            WHEN response_id IS NULL OR (http_status IS NULL AND elapsed_ms >= 10000) THEN 'timeout'
            WHEN (http_status < 400 AND json_valid(body)) IS NOT TRUE THEN 'request_error'
        END AS error
    FROM poll_targets t
    LEFT JOIN api_responses USING (target_id)
    QUALIFY row_number() OVER (
        PARTITION BY target_id ORDER BY requested_at DESC, response_id DESC
    ) = 1
)
