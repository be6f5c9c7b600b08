-- uses: feed_loads
SELECT supplier_id, dt::DATE AS event_date, count(*) AS row_count, count(*) FILTER (is_surplus = 1) AS surplus_rows,
    count(*) FILTER (has_excise = 1) AS excise_rows, sum(volume_sm) AS total_volume, max(dt) AS last_dt
FROM (SELECT * FROM item_loads UNION ALL BY NAME SELECT * FROM feed_loads)
GROUP BY ALL
