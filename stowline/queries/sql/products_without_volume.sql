-- uses: stored_volumes
SELECT nm_id,
    CASE WHEN version_ts IS NULL THEN 'absent' WHEN vol IS NULL THEN 'null_volume' ELSE 'not_positive' END AS reason,
    count(*) AS row_count, count(DISTINCT nullif(shk_id, 0)) AS item_count, max(dt) AS last_dt
FROM item_loads LEFT JOIN stored_volumes USING (nm_id)
WHERE nm_id <> 0 AND coalesce(vol, 0) <= 0
GROUP BY ALL
