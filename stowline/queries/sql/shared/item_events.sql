-- Item messages parsed: the members that fit their field's type, as columns.
-- uses: item_payloads, item_cells
SELECT msg_partition, msg_offset, msg_time, payload IS NOT NULL AS readable,
    sent['shk_id']::BIGINT AS shk_id,
    sent['wbsticker_id']::BIGINT AS wbsticker_id,
    sent['barcode'] AS barcode,
    sent['chrt_id']::BIGINT AS chrt_id,
    sent['nm_id']::BIGINT AS nm_id,
    sent['dt'] AS dt,
    sent['employee_id']::BIGINT AS employee_id,
    sent['place_id']::BIGINT AS place_id,
    sent['state_id'] AS state_id,
    sent['office_id']::BIGINT AS office_id,
    sent['wh_id']::BIGINT AS wh_id,
    sent['is_stock']::BOOLEAN AS is_stock,
    sent['is_podsort']::BOOLEAN AS is_podsort,
    sent['box_id']::BIGINT AS box_id,
    sent['container_id']::BIGINT AS container_id,
    sent['transfer_box_id']::BIGINT AS transfer_box_id,
    sent['pallet_id']::BIGINT AS pallet_id,
    sent['place_name'] AS place_name,
    sent['stage']::BIGINT AS stage,
    sent['street']::BIGINT AS street,
    sent['section']::BIGINT AS section,
    sent['rack']::BIGINT AS rack,
    sent['field']::BIGINT AS field,
    sent['place_type_id']::BIGINT AS place_type_id,
    sent['ext_barcode']::BIGINT AS ext_barcode,
    sent['no_wb_sticker']::BOOLEAN AS no_wb_sticker,
    sent['goods_sticker']::BIGINT AS goods_sticker,
    sent['goods_sticker_type']::BIGINT AS goods_sticker_type,
    sent['tare']::BIGINT AS tare,
    sent['tare_type'] AS tare_type,
    sent['gi_id']::BIGINT AS gi_id,
    sent['supplier_id']::BIGINT AS supplier_id,
    sent['imei']::BIGINT AS imei,
    sent['serial_number']::BIGINT AS serial_number,
    sent['fur_mark']::BIGINT AS fur_mark,
    sent['invdet_id']::BIGINT AS invdet_id,
    sent['expire_dt'] AS expire_dt,
    sent['has_excise']::BOOLEAN AS has_excise,
    sent['supplier_box_id']::BIGINT AS supplier_box_id,
    sent['is_surplus']::BOOLEAN AS is_surplus,
    sent['supplier_boxcode'] AS supplier_boxcode,
    sent['ext_ids'] AS ext_ids,
    sent['correction_dt'] AS correction_dt
FROM item_payloads
LEFT JOIN (
    SELECT msg_partition, msg_offset, map_from_entries(list((name, value ->> '$'))) AS sent
    FROM item_cells WHERE state = 'filled' GROUP BY ALL
) USING (msg_partition, msg_offset)
