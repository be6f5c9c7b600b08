-- A fraction's digits are taken from the payload's text, since a double would lose some of them.
-- uses: item_cells
SELECT msg_partition, msg_offset, name AS field_name,
    CASE WHEN declared = 'BIGINT' THEN try_cast(
        CASE kind
            WHEN 'VARCHAR' THEN regexp_extract(value ->> '$', '^-?\d+$')
            WHEN 'DOUBLE' THEN regexp_extract(text, '"' || name || '"\s*:\s*(-?\d+)\.0+\s*[,}]', 1)
        END AS BIGINT)
    END AS recovered_integer,
    CASE
        WHEN declared = 'BOOLEAN' AND value::VARCHAR IN ('1', '"true"') THEN true
        WHEN declared = 'BOOLEAN' AND value::VARCHAR IN ('0', '"false"') THEN false
    END AS recovered_flag
FROM item_cells WHERE state = 'mistyped'
