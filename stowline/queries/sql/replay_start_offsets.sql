SELECT msg_partition, from_date, start_offset, count(*) AS replayed_messages,
    count(*) FILTER (msg_time < from_date) AS earlier_messages
FROM (
    SELECT msg_partition, from_date, min(msg_offset) AS start_offset
    FROM (SELECT DISTINCT msg_partition, msg_time::DATE AS from_date FROM item_topic)
    JOIN item_topic USING (msg_partition)
    WHERE msg_time >= from_date GROUP BY ALL
) JOIN item_topic USING (msg_partition)
WHERE msg_offset >= start_offset
GROUP BY ALL
