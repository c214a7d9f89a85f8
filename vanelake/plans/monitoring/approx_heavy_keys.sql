SELECT hex(msg_key) AS key_hex, try(decode(msg_key)) AS city, estimated_messages, total_messages
FROM (
    SELECT msg_key, count(*) AS estimated_messages,
        (sum(count(*)) OVER ())::BIGINT AS total_messages
    FROM topic_messages
    WHERE msg_key IS NOT NULL
    GROUP BY msg_key
)
WHERE estimated_messages * 100 >= total_messages
