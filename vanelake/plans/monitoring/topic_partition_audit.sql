SELECT msg_partition, count(*) AS n_messages, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
    count(*) FILTER (step > 1) AS n_gaps, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (lateness > 0) AS n_late, max(lateness) AS max_lateness_ms
FROM (
    SELECT msg_partition, msg_offset, octet_length(msg_value) AS bytes,
        floor(epoch_us(msg_timestamp) / 1000)::BIGINT AS ms,
        msg_offset - lag(msg_offset) OVER w AS step, max(ms) OVER w - ms AS lateness
    FROM topic_messages
    WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
