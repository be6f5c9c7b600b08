SELECT stripped AS barcode, count(DISTINCT chrt_id) AS variants, count(DISTINCT nullif(nm_id, 0)) AS products,
    count(*) AS row_count, first(chrt_id ORDER BY loaded DESC, chrt_id) AS top_chrt_id
FROM (
    SELECT *, trim(barcode, E' \t\r\n') AS stripped, count(*) OVER (PARTITION BY stripped, chrt_id) AS loaded
    FROM item_loads WHERE chrt_id <> 0
)
WHERE stripped <> ''
GROUP BY stripped HAVING variants > 1
