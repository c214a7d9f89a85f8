SELECT send_id, collector_id, sent_at, try(decode(msg_key)) AS city
FROM producer_sends s
WHERE NOT EXISTS (
    SELECT 1 FROM topic_messages m
    WHERE m.topic = s.topic AND m.msg_value = s.msg_value
        AND m.msg_key IS NOT DISTINCT FROM s.msg_key
        AND epoch_us(m.msg_timestamp) - epoch_us(s.sent_at) BETWEEN 0 AND 300000000
)
