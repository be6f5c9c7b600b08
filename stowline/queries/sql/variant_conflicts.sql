-- uses: pair_events
SELECT shk_id, count(DISTINCT chrt_id) AS variants, count(*) AS messages,
    first(chrt_id ORDER BY sent DESC, chrt_id) AS top_chrt_id, max(sent) AS top_messages,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY shk_id, chrt_id) AS sent FROM pair_events WHERE shk_id > 0 AND chrt_id > 0)
GROUP BY shk_id HAVING variants > 1
