SELECT wh_id, row_number() OVER (PARTITION BY wh_id ORDER BY micros DESC, silent_from)::INT AS silence_rank,
    silent_from, silent_until, micros / 1e6 AS silent_seconds
FROM (
    SELECT wh_id, lag(msg_time) OVER (PARTITION BY wh_id ORDER BY msg_time) AS silent_from, msg_time AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS micros
    FROM (SELECT DISTINCT wh_id, msg_time FROM item_archive WHERE wh_id IS NOT NULL)
)
WHERE silent_from IS NOT NULL
QUALIFY silence_rank <= 10
