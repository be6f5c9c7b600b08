-- uses: feed_loads, stored_volumes
SELECT msg_partition, msg_offset, nm_id, vol AS volume_sm FROM feed_loads LEFT JOIN stored_volumes USING (nm_id)
