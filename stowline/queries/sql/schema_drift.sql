-- uses: item_members, declared_fields
SELECT name AS member_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
        AS json_type,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM item_members ANTI JOIN declared_fields USING (name)
GROUP BY ALL
