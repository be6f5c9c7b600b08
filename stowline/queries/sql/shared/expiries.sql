-- Every expiry text of the feed and the archive as it is stored; null if it is invalid.
-- uses: item_events
SELECT text,
    CASE WHEN regexp_full_match(left(text, 10), '\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%'
        THEN try_cast(replace(left(text, 10), '2270', '2260') AS TIMESTAMP)
    END AS stored
FROM (SELECT expire_dt AS text FROM item_events UNION SELECT expire_dt FROM item_archive)
