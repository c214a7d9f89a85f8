SELECT msg_partition, msg_offset, city, text AS json_value FROM message_documents
