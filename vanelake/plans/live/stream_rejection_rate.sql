SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(msg_timestamp))) AS window_start,
    count(*) AS n_messages, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND city_name IS NULL) AS n_nameless,
    count(reason) / count(*) AS rejected_share
FROM message_payloads
GROUP BY 1
