-- One row per top-level member of a readable item payload.
-- uses: item_payloads
SELECT msg_partition, msg_offset, msg_time, text, member.key AS name, member.type AS kind, member.value AS value
FROM item_payloads, json_each(payload) AS member
