-- uses: feed_loads, updated_volumes
SELECT msg_partition, msg_offset, shk_id, nm_id, if(msg_time < '2024-03-04', volume_sm, coalesce(vol, 0)) AS volume_sm
FROM feed_loads LEFT JOIN updated_volumes USING (nm_id)
