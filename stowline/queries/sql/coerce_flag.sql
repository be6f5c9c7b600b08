SELECT msg_partition, msg_offset, has_excise IS TRUE AS has_excise, is_surplus IS TRUE AS is_surplus FROM item_archive
