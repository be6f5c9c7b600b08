SELECT * REPLACE (hex(msg_key) AS msg_key, hex(msg_value) AS msg_value) FROM pair_topic
