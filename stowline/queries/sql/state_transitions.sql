-- uses: dated_items
SELECT from_state, to_state, count(*) AS transitions, avg(wait) AS mean_wait_seconds, median(wait) AS median_wait_seconds
FROM (
    SELECT lag(state_id) OVER in_order AS from_state, state_id AS to_state, epoch(dt - lag(dt) OVER in_order) AS wait
    FROM (SELECT DISTINCT shk_id, dt, state_id FROM dated_items)
    WINDOW in_order AS (PARTITION BY shk_id ORDER BY dt, state_id)
)
WHERE from_state IS NOT NULL
GROUP BY ALL
