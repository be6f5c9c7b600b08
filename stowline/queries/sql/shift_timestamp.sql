SELECT msg_partition, msg_offset, msg_time, date_trunc('second', msg_time + INTERVAL 3 HOUR) AS msg_local FROM item_archive
