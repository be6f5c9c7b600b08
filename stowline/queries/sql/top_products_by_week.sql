-- uses: dated_items
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, nm_id)::INT AS product_rank,
    nm_id, count(*) AS item_count, sum(volume) AS total_volume,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS item_share
FROM (
    SELECT date_trunc('week', dt)::DATE AS week_start, nm_id, shk_id, max(volume_sm) AS volume
    FROM dated_items WHERE nm_id <> 0 GROUP BY ALL
)
GROUP BY week_start, nm_id
QUALIFY product_rank <= 10
