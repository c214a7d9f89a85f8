SELECT msg_partition, msg_offset, topic, msg_timestamp, city, text AS json_value
FROM message_documents
