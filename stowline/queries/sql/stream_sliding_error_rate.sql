-- uses: clean_events
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable_messages, count(*) FILTER (unfit_fields <> '') AS rejected_messages,
    (unreadable_messages + rejected_messages) / messages AS error_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM clean_events WHERE origin = 'feed'
)
GROUP BY window_start
