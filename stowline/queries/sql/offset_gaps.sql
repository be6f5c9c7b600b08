-- uses: both_topics
SELECT feed, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, lag(msg_time) OVER in_order AS time_before, msg_time AS time_after
FROM both_topics
WINDOW in_order AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
