-- uses: stored_volumes
SELECT measured.*, measured.version_ts = latest.version_ts AND measured.vol IS NOT DISTINCT FROM latest.vol AS is_current
FROM (
    SELECT nm_id, version_ts, vol, median(vol) OVER (PARTITION BY nm_id) AS median_vol
    FROM (SELECT DISTINCT * FROM product_volumes WHERE vol > 0 AND isfinite(vol))
    QUALIFY count(*) OVER (PARTITION BY nm_id) >= 3 AND (vol > 10 * median_vol OR vol * 10 < median_vol)
) measured JOIN stored_volumes latest USING (nm_id)
