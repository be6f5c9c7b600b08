-- uses: item_events, stored_volumes
SELECT DISTINCT msg_time::DATE AS batch_date, stored_volumes.nm_id, vol AS volume_sm
FROM item_events JOIN stored_volumes ON coalesce(item_events.nm_id, 0) = stored_volumes.nm_id
