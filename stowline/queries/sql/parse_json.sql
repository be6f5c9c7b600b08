-- uses: pair_events
SELECT msg_partition, msg_offset, readable, mistyped, shk_id, chrt_id FROM pair_events
