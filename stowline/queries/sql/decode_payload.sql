SELECT msg_partition, msg_offset, try(decode(msg_value)) AS payload FROM item_topic
