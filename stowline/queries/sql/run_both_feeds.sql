-- uses: clean_events, clean_pairs
SELECT feed, msg_partition, count(*) FILTER (accepted) AS loaded_rows,
    count(*) FILTER (NOT accepted) AS rejected_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT 'item_topic' AS feed, msg_partition, msg_offset, unfit_fields = '' AS accepted
    FROM clean_events WHERE origin = 'feed'
    UNION ALL
    SELECT 'pair_topic', msg_partition, msg_offset, accepted FROM clean_pairs
)
GROUP BY ALL
