-- uses: pair_events
WITH RECURSIVE reported AS (SELECT DISTINCT shk_id, chrt_id FROM pair_events WHERE shk_id > 0 AND chrt_id > 0),
spokes AS (SELECT chrt_id AS a, min(chrt_id) OVER (PARTITION BY shk_id) AS b FROM reported),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, chrt_id) AS (
    SELECT DISTINCT chrt_id, chrt_id FROM reported
    UNION
    SELECT origin, b FROM reached JOIN links ON chrt_id = a WHERE b > origin
),
variants AS (SELECT chrt_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT chrt_id, group_id, group_variants, group_items
FROM variants JOIN (
    SELECT group_id, count(DISTINCT chrt_id) AS group_variants, count(DISTINCT shk_id) AS group_items
    FROM variants JOIN reported USING (chrt_id) GROUP BY ALL
) USING (group_id)
