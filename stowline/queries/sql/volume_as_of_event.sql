SELECT shk_id, loads.nm_id, dt, volume_sm, vol AS volume_then, version_ts
FROM item_loads loads
ASOF LEFT JOIN (SELECT nm_id, version_ts, max(vol) AS vol FROM product_volumes GROUP BY ALL) versions
    ON loads.nm_id = versions.nm_id AND dt - INTERVAL 3 HOUR >= version_ts
