-- uses: both_topics
SELECT feed, msg_partition, msg_offset, topic, msg_time, msg_time_type, msg_time::DATE AS msg_date,
    hex(msg_key) AS key_hex, octet_length(msg_value) AS payload_bytes, sha256(msg_value) AS payload_sha256
FROM both_topics
