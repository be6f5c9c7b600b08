-- uses: updated_volumes
SELECT *, (SELECT count(version_ts) FROM volume_updates WHERE volume_updates.nm_id = updated_volumes.nm_id) AS updates_seen
FROM updated_volumes
