-- uses: feed_loads, updated_volumes
SELECT msg_partition, msg_offset, nm_id,
    CASE WHEN feed_loads.volume_sm > 0 THEN 'at_once' WHEN vol > 0 THEN 'on_retry' ELSE 'waiting' END AS outcome,
    CASE outcome WHEN 'at_once' THEN feed_loads.volume_sm WHEN 'on_retry' THEN vol END AS volume_sm
FROM feed_loads LEFT JOIN updated_volumes USING (nm_id)
