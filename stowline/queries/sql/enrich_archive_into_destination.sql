-- uses: enriched_events
SELECT * FROM item_loads
UNION ALL
SELECT * EXCLUDE (origin, msg_partition, msg_offset, msg_time, office_id, wh_id)
FROM (SELECT DISTINCT * FROM enriched_events WHERE origin = 'archive')
