SELECT msg_partition, msg_offset, coalesce(expire_dt, '1970-01-01') AS expire_dt, coalesce(ext_ids, '') AS ext_ids
FROM item_archive
