-- uses: item_events
SELECT * EXCLUDE (msg_time) FROM item_events
