WITH RECURSIVE marks AS (
    SELECT DISTINCT * FROM (
        UNPIVOT (SELECT shk_id, wbsticker_id, imei, serial_number FROM item_archive)
        ON wbsticker_id, imei, serial_number INTO NAME kind VALUE mark
    )
    WHERE shk_id > 0 AND mark > 0
),
spokes AS (SELECT shk_id AS a, min(shk_id) OVER (PARTITION BY kind, mark) AS b FROM marks),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, shk_id) AS (
    SELECT DISTINCT shk_id, shk_id FROM item_archive WHERE shk_id > 0
    UNION
    SELECT origin, b FROM reached JOIN links ON shk_id = a WHERE b > origin
)
SELECT shk_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY shk_id
