SELECT msg_partition, msg_offset, shk_id, 'shkCreate_kafka' AS entry FROM item_archive
