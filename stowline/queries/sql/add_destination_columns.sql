-- uses: feed_loads, item_events
SELECT *, 0::BIGINT AS wbsticker_id, 0::BIGINT AS wh_id FROM item_loads
UNION ALL
SELECT loads.* EXCLUDE (msg_partition, msg_offset, msg_time),
    if(loads.msg_time < '2024-03-04', 0, coalesce(wbsticker_id, 0)),
    if(loads.msg_time < '2024-03-04', 0, coalesce(wh_id, 0))
FROM feed_loads loads JOIN item_events USING (msg_partition, msg_offset)
