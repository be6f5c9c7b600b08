SELECT column_name, spelling,
    CASE WHEN column_name = 'state_id' AND tidy IN ('NEW', 'RET', 'HLD', 'CHK', 'SRT', 'PUT', 'DMG')
        OR column_name = 'tare_type' AND tidy IN ('BAG', 'BOX', 'CRT', 'PAL') THEN tidy END AS code,
    count(*) AS row_count
FROM (
    SELECT *, translate(upper(regexp_replace(spelling, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), 'АВЕКМНОРСТХ', 'ABEKMHOPCTX') AS tidy
    FROM (
        SELECT 'state_id' AS column_name, state_id AS spelling FROM item_loads
        UNION ALL SELECT 'tare_type', tare_type FROM item_loads
    )
)
GROUP BY ALL
