-- uses: feed_loads
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM feed_loads
