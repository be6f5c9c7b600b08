-- uses: feed_loads
SELECT dt::DATE AS event_date, coalesce(sum(sent), 0)::BIGINT AS topic_rows,
    coalesce(sum(loaded), 0)::BIGINT AS loaded_rows, count(sent + loaded) AS in_both,
    count(*) FILTER (loaded IS NULL) AS only_in_topic, count(*) FILTER (sent IS NULL) AS only_in_loads
FROM (SELECT shk_id, dt, count(*) AS sent FROM feed_loads GROUP BY ALL)
FULL JOIN (SELECT shk_id, dt, count(*) AS loaded FROM item_loads GROUP BY ALL) USING (shk_id, dt)
GROUP BY 1
