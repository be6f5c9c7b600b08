-- uses: enriched_events
SELECT CASE grouping(office_id, wh_id, event_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'warehouse' WHEN 3 THEN 'office' ELSE 'total'
    END AS grain,
    office_id, wh_id, event_date, count(*) AS row_count, count(DISTINCT nullif(shk_id, 0)) AS item_count,
    sum(volume_sm) AS total_volume, count(*) FILTER (volume_sm = 0) AS unmeasured_rows
FROM (
    SELECT coalesce(office_id, 0) AS office_id, coalesce(wh_id, 0) AS wh_id, dt::DATE AS event_date, shk_id, volume_sm
    FROM enriched_events WHERE origin = 'feed'
)
GROUP BY ROLLUP (office_id, wh_id, event_date) HAVING row_count > 0
