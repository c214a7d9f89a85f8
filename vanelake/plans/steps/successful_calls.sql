SELECT response_id, target_id, city, body AS payload, answered_ms FROM successful_answers
