-- uses: item_events
SELECT * FROM product_volumes WHERE nm_id IN (SELECT coalesce(nm_id, 0) FROM item_events)
