-- uses: item_payloads, item_cells, item_events, clean_events
SELECT msg_partition, msg_offset, field_name, arg_min(reason, precedence) AS reason
FROM (
    SELECT msg_partition, msg_offset, '' AS field_name,
        if(octet_length(msg_value) > 0, 'malformed', 'no_payload') AS reason, 0 AS precedence
    FROM item_payloads WHERE payload IS NULL
    UNION ALL
    SELECT msg_partition, msg_offset, name, 'mistyped', 1 FROM item_cells WHERE state = 'mistyped'
    UNION ALL
    SELECT msg_partition, msg_offset, 'shk_id', 'missing', 2 FROM item_events WHERE readable AND shk_id IS NULL
    UNION ALL
    SELECT msg_partition, msg_offset, 'dt', 'missing', 2 FROM item_events WHERE readable AND dt IS NULL
    UNION ALL
    SELECT msg_partition, msg_offset, name, if(name IN ('dt', 'expire_dt'), 'invalid_time', 'out_of_range'), 3
    FROM clean_events, unnest(string_split(unfit_fields, ',')) AS unfit(name)
    WHERE origin = 'feed' AND unfit_fields <> ''
)
GROUP BY ALL
