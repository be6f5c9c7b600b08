SELECT *, first_value(chrt_id) OVER (PARTITION BY shk_id ORDER BY msg_partition, msg_offset) AS chrt_id_new
FROM (SELECT msg_partition, msg_offset, coalesce(shk_id, 0) AS shk_id, coalesce(chrt_id, 0) AS chrt_id FROM item_archive)
