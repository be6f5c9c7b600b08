-- The records of both feeds.
SELECT 'item_topic' AS feed, * FROM item_topic UNION ALL SELECT 'pair_topic', * FROM pair_topic
