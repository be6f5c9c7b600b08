-- uses: instants
SELECT msg_partition, msg_offset,
    CASE WHEN dt IS NULL THEN 'missing' WHEN utc IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    utc AS event_utc, if(dt IS NULL, TIMESTAMP '1970-01-01', stored) AS event_local
FROM item_archive LEFT JOIN instants ON dt = text
