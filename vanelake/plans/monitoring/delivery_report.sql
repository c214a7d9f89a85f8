SELECT topic, msg_partition,
    CASE WHEN msg_partition IS NULL THEN 'failed' ELSE 'delivered' END AS status,
    count(*) AS n, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM (
    SELECT s.topic, msg_partition, msg_offset
    FROM producer_sends s
    LEFT JOIN topic_messages m ON m.topic = s.topic AND m.msg_value = s.msg_value
        AND m.msg_key IS NOT DISTINCT FROM s.msg_key
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY msg_partition, msg_offset) = 1
)
GROUP BY topic, msg_partition
