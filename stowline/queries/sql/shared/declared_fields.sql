-- The 43 event fields with their types, which are those of the archive.
SELECT column_name AS name, column_type AS declared
FROM (DESCRIBE item_archive)
WHERE column_name NOT IN ('msg_offset', 'msg_partition', 'msg_time')
