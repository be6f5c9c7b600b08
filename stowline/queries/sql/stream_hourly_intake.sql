-- uses: feed_loads
SELECT date_trunc('hour', dt) AS hour_start, state_id, count(*) AS row_count, sum(volume_sm) AS total_volume,
    count(*) FILTER (is_surplus = 1) AS surplus_rows
FROM feed_loads WHERE dt <> TIMESTAMP '1970-01-01'
GROUP BY ALL
