SELECT msg_partition, msg_offset, expire_dt,
    CASE WHEN regexp_matches(expire_dt, '^\d{4}-\d\d-\d\d') AND expire_dt NOT LIKE '0000%'
        THEN try_cast(left(expire_dt, 10) AS TIMESTAMP)
    END AS midnight
FROM item_archive
