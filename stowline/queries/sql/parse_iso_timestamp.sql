-- uses: instants
SELECT msg_partition, msg_offset, dt, utc AS event_utc FROM item_archive LEFT JOIN instants ON dt = text
