SELECT msg_partition, msg_offset, expire_dt, left(expire_dt, 10) AS date_text FROM item_archive
