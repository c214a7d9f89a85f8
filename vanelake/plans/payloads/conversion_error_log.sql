SELECT reason, count(*) OVER (PARTITION BY reason) AS n, msg_partition AS first_partition,
    msg_offset AS first_offset, hex(msg_value) AS sample_hex
FROM message_payloads
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reason ORDER BY msg_partition, msg_offset) = 1
