-- Each logged call once, with the time of its answer and whether that is worth publishing.
SELECT DISTINCT *,
    floor(epoch_us(requested_at) / 1000)::BIGINT + elapsed_ms AS answered_ms,
    coalesce(http_status < 400 AND len(try(json_keys(body))) > 0, false) AS succeeded
FROM api_responses
