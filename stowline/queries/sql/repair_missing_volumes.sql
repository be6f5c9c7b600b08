-- uses: updated_volumes
SELECT * EXCLUDE (vol) REPLACE (if(repaired, vol, volume_sm) AS volume_sm)
FROM (
    SELECT item_loads.*, vol, coalesce(volume_sm = 0 AND vol > 0, false) AS repaired
    FROM item_loads LEFT JOIN updated_volumes USING (nm_id)
)
