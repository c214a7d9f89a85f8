-- Every message with its key and value as text, and as doc if the value is a JSON object.
SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
FROM (SELECT *, try(decode(msg_key)) AS city, try(decode(msg_value)) AS text FROM topic_messages)
