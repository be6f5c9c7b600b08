-- uses: stored_volumes
SELECT DISTINCT msg_partition, msg_offset, nm_id, version_ts IS NOT NULL AS matched, vol, version_ts
FROM item_archive LEFT JOIN stored_volumes USING (nm_id)
