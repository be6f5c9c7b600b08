-- The loaded rows that name an item and a time.
SELECT * FROM item_loads WHERE shk_id <> 0 AND dt <> TIMESTAMP '1970-01-01'
