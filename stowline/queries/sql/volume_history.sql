-- uses: all_versions
SELECT nm_id, min(version_ts) AS valid_from,
    lead(min(version_ts)) OVER (PARTITION BY nm_id ORDER BY min(version_ts)) AS valid_to,
    vol, valid_to IS NULL AS is_current, count(*) AS versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY nm_id ORDER BY version_ts)
        - row_number() OVER (PARTITION BY nm_id, vol ORDER BY version_ts) AS island
    FROM (SELECT nm_id, version_ts, max(vol) AS vol FROM all_versions GROUP BY ALL)
)
GROUP BY nm_id, vol, island
