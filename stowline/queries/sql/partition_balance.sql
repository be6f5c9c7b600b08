-- uses: both_topics
SELECT feed, msg_partition, messages, payload_bytes, messages / avg(messages) OVER (PARTITION BY feed) AS load_ratio,
    distinct_keys, hex(msg_key) AS top_key_hex, coalesce(key_messages, 0) AS top_key_messages
FROM (
    SELECT feed, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
        count(DISTINCT msg_key) AS distinct_keys
    FROM both_topics GROUP BY ALL
) LEFT JOIN (
    SELECT feed, msg_partition, msg_key, count(*) AS key_messages
    FROM both_topics WHERE msg_key IS NOT NULL GROUP BY feed, msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY feed, msg_partition ORDER BY key_messages DESC, msg_key) = 1
) USING (feed, msg_partition)
