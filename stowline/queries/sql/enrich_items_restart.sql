-- uses: feed_loads
SELECT * EXCLUDE (msg_time), (msg_time >= '2024-03-01')::BIGINT + (msg_time >= '2024-03-04')::BIGINT AS batch_id
FROM feed_loads
