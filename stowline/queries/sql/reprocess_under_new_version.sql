-- uses: feed_loads, updated_volumes
SELECT dt::DATE AS event_date, count(*) AS rows_v1, count(*) AS rows_v2,
    sum(volume_sm) AS volume_v1, sum(coalesce(vol, 0)) AS volume_v2,
    count(*) FILTER (volume_sm <> coalesce(vol, 0)) AS changed_rows
FROM feed_loads LEFT JOIN updated_volumes USING (nm_id)
GROUP BY 1
