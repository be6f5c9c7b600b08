SELECT employee_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS scans, sum(volume_sm) AS total_volume
FROM (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY employee_id ORDER BY dt) AS session_no
    FROM (
        SELECT *, epoch(dt - lag(dt) OVER (PARTITION BY employee_id ORDER BY dt)) AS pause
        FROM item_loads WHERE employee_id <> 0 AND dt <> TIMESTAMP '1970-01-01'
    )
)
GROUP BY employee_id, session_no
