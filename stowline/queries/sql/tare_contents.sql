WITH packed AS (SELECT * FROM item_loads WHERE tare <> 0 AND shk_id <> 0)
SELECT tare,
    coalesce((
        SELECT tare_type FROM packed WHERE packed.tare = items.tare AND tare_type <> ''
        GROUP BY tare_type ORDER BY count(DISTINCT shk_id) DESC, tare_type LIMIT 1
    ), '') AS tare_type,
    count(*) AS item_count,
    (SELECT count(DISTINCT nullif(nm_id, 0)) FROM packed WHERE packed.tare = items.tare) AS products,
    sum(volume) AS total_volume, count(*) FILTER (volume = 0) AS unmeasured_items
FROM (SELECT tare, shk_id, max(volume_sm) AS volume FROM packed GROUP BY ALL) items
GROUP BY tare
