SELECT response_id, answered_ms AS ingestion_timestamp_ms FROM successful_answers
