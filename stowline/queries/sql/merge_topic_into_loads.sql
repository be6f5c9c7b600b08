-- uses: feed_loads
WITH winners AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM feed_loads
    WHERE shk_id <> 0 AND dt <> TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY shk_id, dt ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT *, 'kept' AS outcome FROM item_loads ANTI JOIN winners USING (shk_id, dt)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN item_loads USING (shk_id, dt)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN item_loads USING (shk_id, dt)
