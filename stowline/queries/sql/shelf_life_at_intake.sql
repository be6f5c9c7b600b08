-- uses: dated_items
SELECT supplier_id, shelf_life, count(*) AS item_count, sum(volume_sm) AS total_volume,
    min(days_left) FILTER (shelf_life NOT IN ('unknown', 'unlimited')) AS min_days_left
FROM (
    SELECT *, (expire_dt::DATE - dt::DATE)::INT AS days_left,
        CASE
            WHEN expire_dt::DATE = DATE '1970-01-01' THEN 'unknown'
            WHEN year(expire_dt) >= 2260 THEN 'unlimited'
            WHEN days_left < 0 THEN 'expired'
            WHEN days_left <= 30 THEN 'short'
            ELSE 'long'
        END AS shelf_life
    FROM dated_items
    QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt, expire_dt, supplier_id, volume_sm) = 1
)
GROUP BY ALL
