-- uses: item_payloads
SELECT time_bucket(INTERVAL 50 SECOND, msg_time, TIMESTAMP '1970-01-01') AS batch_start, count(*) AS messages,
    count(*) FILTER (payload IS NULL) AS unreadable_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM item_payloads GROUP BY ALL
