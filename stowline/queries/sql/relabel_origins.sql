WITH RECURSIVE links AS (
    SELECT shk_id, min(previous) AS previous
    FROM (
        SELECT shk_id, if(json_valid(ext_ids), ext_ids, 'null') AS note, try_cast(note ->> 'prev_shk' AS BIGINT) AS previous
        FROM item_loads
    )
    WHERE shk_id <> 0 AND json_type(note, 'prev_shk') = 'UBIGINT' AND previous > 0
    GROUP BY ALL
),
descendants (shk_id, origin, hops) AS (
    SELECT shk_id, previous, 1 FROM links WHERE previous NOT IN (SELECT shk_id FROM links)
    UNION ALL
    SELECT links.shk_id, origin, hops + 1 FROM descendants JOIN links ON previous = descendants.shk_id
)
SELECT shk_id, if(previous IS NULL, shk_id, origin) AS origin_shk_id, if(previous IS NULL, 0, hops) AS hops,
    CASE
        WHEN previous IS NULL THEN 'original'
        WHEN origin IS NULL THEN 'loop'
        WHEN origin IN (SELECT shk_id FROM item_loads) THEN 'traced'
        ELSE 'lost'
    END AS status
FROM (SELECT DISTINCT shk_id FROM item_loads WHERE shk_id <> 0)
LEFT JOIN links USING (shk_id)
LEFT JOIN descendants USING (shk_id)
