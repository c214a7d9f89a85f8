SELECT consumer, msg_partition, committed_offset, max(msg_offset) AS end_offset,
    count(*) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS unread_messages,
    min(msg_timestamp) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS oldest_unread
FROM (
    SELECT *, unnest((SELECT list(DISTINCT consumer) FROM offset_commits)) AS consumer
    FROM topic_messages
)
LEFT JOIN latest_commits USING (consumer, msg_partition)
GROUP BY consumer, msg_partition, committed_offset
