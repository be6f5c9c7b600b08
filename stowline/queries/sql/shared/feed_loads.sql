-- What the main job makes of the item feed, with each message's id and time.
-- uses: enriched_events
SELECT * EXCLUDE (origin, office_id, wh_id) FROM enriched_events WHERE origin = 'feed'
