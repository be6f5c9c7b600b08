-- Each product's current row in product_volumes.
SELECT * FROM product_volumes
QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY version_ts DESC, vol DESC NULLS LAST) = 1
