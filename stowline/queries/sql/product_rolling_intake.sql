SELECT *, (sum(row_count) OVER seven_days)::BIGINT AS rows_7d, sum(day_volume) OVER seven_days AS volume_7d,
    (sum(row_count) OVER (PARTITION BY nm_id ORDER BY event_date))::BIGINT AS rows_to_date
FROM (
    SELECT nm_id, dt::DATE AS event_date, count(*) AS row_count, sum(volume_sm) AS day_volume
    FROM item_loads WHERE dt <> TIMESTAMP '1970-01-01' GROUP BY ALL
)
WINDOW seven_days AS (PARTITION BY nm_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
