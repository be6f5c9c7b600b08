-- uses: clean_pairs
SELECT msg_partition, msg_offset, 0::BIGINT AS batch_id, shk_id, chrt_id, shk_id AS shk_id_new,
    first_value(chrt_id) OVER (PARTITION BY shk_id ORDER BY msg_partition, msg_offset) AS chrt_id_new,
    'shkCreate_kafka' AS entry
FROM clean_pairs WHERE accepted
