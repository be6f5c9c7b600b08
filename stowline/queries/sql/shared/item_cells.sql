-- One row per declared member that an item payload carries, judged against its field's type.
-- uses: item_members, declared_fields
SELECT *,
    CASE
        WHEN kind = 'NULL' THEN 'json_null'
        WHEN declared = 'VARCHAR' OR declared = 'BOOLEAN' AND kind = 'BOOLEAN' THEN 'filled'
        WHEN declared = 'BIGINT' AND kind IN ('BIGINT', 'UBIGINT') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
            THEN 'filled'
        ELSE 'mistyped'
    END AS state
FROM item_members JOIN declared_fields USING (name)
