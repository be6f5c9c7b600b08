-- uses: item_events
SELECT msg_partition, msg_offset, shk_id, barcode, chrt_id, nm_id, dt, employee_id, place_id, state_id, tare, tare_type,
    gi_id, supplier_id, invdet_id, expire_dt, has_excise, supplier_box_id, is_surplus, ext_ids
FROM item_events
