-- The accepted messages of feed and archive with their volume and tag.
-- uses: clean_events, stored_volumes
SELECT clean_events.* EXCLUDE (readable, unfit_fields), coalesce(vol, 0) AS volume_sm, 'shkCreate_kafka' AS entry
FROM clean_events LEFT JOIN stored_volumes USING (nm_id)
WHERE unfit_fields = ''
