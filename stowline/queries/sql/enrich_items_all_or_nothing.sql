-- uses: feed_loads
SELECT msg_partition, time_bucket(INTERVAL 50 SECOND, msg_time, TIMESTAMP '1970-01-01') AS batch_start,
    count(*) AS messages,
    count(*) FILTER (entry IS NULL) AS bad_messages,
    min(msg_offset) FILTER (entry IS NULL) AS first_bad_offset,
    if(bad_messages = 0, messages, 0) AS loaded_rows,
    if(bad_messages = 0, sum(volume_sm), 0) AS loaded_volume
FROM item_topic LEFT JOIN feed_loads USING (msg_partition, msg_offset, msg_time)
GROUP BY 1, 2
