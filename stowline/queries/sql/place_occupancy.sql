SELECT place_id, count(*) AS item_count, count(DISTINCT nullif(nm_id, 0)) AS products, sum(volume_sm) AS total_volume,
    min(dt) AS oldest_dt
FROM (
    SELECT * FROM item_loads WHERE shk_id <> 0
    QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, place_id DESC, nm_id DESC, volume_sm DESC) = 1
)
GROUP BY ALL
