-- uses: dated_items
SELECT *
FROM (
    SELECT gi_id, count(*) AS item_count, count(*) FILTER (surplus) AS surplus_items, sum(volume) AS total_volume,
        min(received) AS started_dt, max(received) AS finished_dt
    FROM (
        SELECT gi_id, shk_id, min(dt) AS received, max(volume_sm) AS volume, bool_or(is_surplus = 1) AS surplus
        FROM dated_items WHERE gi_id <> 0 GROUP BY ALL
    )
    GROUP BY ALL
) JOIN (
    SELECT gi_id, count(DISTINCT nullif(nm_id, 0)) AS products, count(DISTINCT nullif(invdet_id, 0)) AS delivery_lines
    FROM dated_items GROUP BY ALL
) USING (gi_id)
