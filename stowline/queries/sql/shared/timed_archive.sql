-- Each archived message with a valid event time, once.
-- uses: instants
SELECT DISTINCT item_archive.*, utc AS event_utc, stored AS event_local
FROM item_archive JOIN instants ON dt = text
WHERE utc IS NOT NULL
