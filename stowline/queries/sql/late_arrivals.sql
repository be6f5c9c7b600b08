-- uses: timed_archive
SELECT msg_partition, msg_time::DATE AS msg_date, count(*) AS messages,
    count(*) FILTER (delay > 60e6) AS over_minute, count(*) FILTER (delay > 3600e6) AS over_hour,
    count(*) FILTER (delay > 86400e6) AS over_day, count(*) FILTER (delay < -60e6) AS future_dated,
    count(*) FILTER (event_utc < previous_utc) AS out_of_order
FROM (
    SELECT *, epoch_us(msg_time) - epoch_us(event_utc) AS delay,
        lag(event_utc) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous_utc
    FROM timed_archive
)
GROUP BY ALL
