-- uses: stored_volumes
SELECT nm_id, vol AS volume_sm, version_ts, stored_rows
FROM stored_volumes JOIN (SELECT nm_id, count(*) AS stored_rows FROM product_volumes GROUP BY ALL) USING (nm_id)
