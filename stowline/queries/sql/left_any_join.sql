-- uses: stored_volumes
SELECT msg_partition, msg_offset, nm_id, coalesce(vol, 0) AS vol
FROM (SELECT * REPLACE (coalesce(nm_id, 0) AS nm_id) FROM item_archive) LEFT JOIN stored_volumes USING (nm_id)
