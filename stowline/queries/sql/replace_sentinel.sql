SELECT msg_partition, msg_offset, expire_dt, replace(expire_dt, '2270', '2260') AS replaced FROM item_archive
