-- uses: feed_loads
SELECT shk_id, nm_id, state_id, place_id, tare, min(dt) OVER item AS first_dt, dt AS last_dt, count(*) OVER item AS messages
FROM feed_loads WHERE shk_id <> 0
WINDOW item AS (PARTITION BY shk_id)
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
