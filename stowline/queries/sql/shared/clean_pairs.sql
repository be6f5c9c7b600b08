-- Two-field messages with defaults, and whether the second job accepts them.
-- uses: pair_events
SELECT *, shk_id >= 0 AND chrt_id >= 0 AS accepted
FROM (
    SELECT msg_partition, msg_offset, msg_time, coalesce(shk_id, 0) AS shk_id, coalesce(chrt_id, 0) AS chrt_id
    FROM pair_events
)
