-- uses: item_events, pair_events
SELECT pair.msg_partition AS pair_partition, pair.msg_offset AS pair_offset,
    item.msg_partition AS item_partition, item.msg_offset AS item_offset,
    pair.shk_id, pair.chrt_id AS pair_chrt_id, item.chrt_id AS item_chrt_id, pair.chrt_id = item.chrt_id AS same_variant
FROM pair_events pair
LEFT JOIN item_events item ON pair.shk_id = item.shk_id AND abs(epoch_us(pair.msg_time) - epoch_us(item.msg_time)) <= 600e6
WHERE pair.shk_id > 0
