SELECT hex(encode(city)) AS key_hex FROM successful_answers
