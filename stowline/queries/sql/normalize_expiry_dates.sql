-- uses: expiries
SELECT msg_partition, msg_offset,
    CASE
        WHEN expire_dt IS NULL THEN 'missing'
        WHEN stored IS NULL THEN 'invalid'
        WHEN expire_dt LIKE '2270%' THEN 'sentinel'
        ELSE 'ok'
    END AS status,
    if(expire_dt IS NULL, TIMESTAMP '1970-01-01', stored) AS expiry
FROM item_archive LEFT JOIN expiries ON expire_dt = text
