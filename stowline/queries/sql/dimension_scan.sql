SELECT nm_id, vol, version_ts FROM product_volumes
