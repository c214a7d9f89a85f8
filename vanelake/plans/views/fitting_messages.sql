-- The messages that fit the declared schema.
SELECT * FROM message_payloads WHERE reason IS NULL
