-- uses: stored_volumes, updated_volumes
SELECT merged.*,
    CASE
        WHEN stored.nm_id IS NULL THEN 'inserted'
        WHEN stored.version_ts = merged.version_ts AND stored.vol IS NOT DISTINCT FROM merged.vol THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM updated_volumes merged LEFT JOIN stored_volumes stored ON merged.nm_id = stored.nm_id
