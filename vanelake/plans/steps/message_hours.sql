SELECT msg_partition, msg_offset, ingestion_timestamp_ms, ingestion_hour FROM message_payloads
