SELECT msg_partition, msg_offset, reason FROM message_payloads
