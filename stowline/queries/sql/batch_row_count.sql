-- uses: pair_events
SELECT time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') AS batch_start, count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM pair_events GROUP BY ALL
