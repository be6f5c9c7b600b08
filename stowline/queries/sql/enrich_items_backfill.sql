-- uses: feed_loads
SELECT * EXCLUDE (msg_time) FROM feed_loads
