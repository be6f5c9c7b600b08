-- uses: clean_pairs
SELECT shk_id, chrt_id, shk_id AS shk_id_new, first_value(chrt_id) OVER same_item_and_run AS chrt_id_new,
    'shkCreate_kafka' AS entry
FROM clean_pairs WHERE accepted
WINDOW same_item_and_run AS (PARTITION BY msg_time < '2024-03-04', shk_id ORDER BY msg_partition, msg_offset)
