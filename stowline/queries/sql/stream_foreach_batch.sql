-- uses: clean_pairs
SELECT msg_partition, msg_offset, shk_id, chrt_id FROM clean_pairs WHERE accepted
