-- The text '0' casts to 0 for a number and to false for a flag.
SELECT coalesce(COLUMNS(*), cast_to_type(if(typeof(COLUMNS(*)) = 'VARCHAR', '', '0'), COLUMNS(*)))
FROM (SELECT msg_partition, * EXCLUDE (msg_partition, msg_time) FROM item_archive)
