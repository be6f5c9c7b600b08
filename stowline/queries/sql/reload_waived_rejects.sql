-- uses: clean_events, stored_volumes
SELECT clean_events.* EXCLUDE (origin, msg_time, readable, office_id, wh_id, unfit_fields),
    coalesce(vol, 0) AS volume_sm, 'shkCreate_kafka' AS entry
FROM clean_events LEFT JOIN stored_volumes USING (nm_id)
WHERE origin = 'feed' AND unfit_fields IN ('', 'expire_dt')
