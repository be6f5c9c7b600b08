-- uses: clean_pairs
SELECT msg_partition, msg_offset, batch_start, batch_no, shk_id, chrt_id, shk_id AS shk_id_new,
    first_value(chrt_id) OVER same_item_and_batch AS chrt_id_new, 'shkCreate_kafka' AS entry
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, msg_time, TIMESTAMP '1970-01-01') AS batch_start,
        ((row_number() OVER (PARTITION BY batch_start ORDER BY msg_time, msg_partition, msg_offset) - 1) // 50)::INT
            AS batch_no
    FROM clean_pairs
)
WHERE accepted
WINDOW same_item_and_batch AS (PARTITION BY batch_start, batch_no, shk_id ORDER BY msg_partition, msg_offset)
