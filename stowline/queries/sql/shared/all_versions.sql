-- The stored volume rows and the updates that name a product and a version.
SELECT * FROM product_volumes
UNION ALL
SELECT * FROM volume_updates WHERE nm_id IS NOT NULL AND version_ts IS NOT NULL
