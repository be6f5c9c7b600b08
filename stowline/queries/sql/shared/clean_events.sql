-- The messages of the feed and the rows of the archive (origin), cleaned, with the fields that don't fit.
-- uses: item_events, instants, expiries
SELECT origin, msg_partition, msg_offset, msg_time, readable, office_id, wh_id,
    coalesce(e.shk_id, 0) AS shk_id, coalesce(barcode, '') AS barcode, coalesce(e.chrt_id, 0) AS chrt_id,
    coalesce(e.nm_id, 0) AS nm_id, coalesce(instants.stored, TIMESTAMP '1970-01-01') AS dt,
    coalesce(e.employee_id, 0) AS employee_id, coalesce(e.place_id, 0) AS place_id, coalesce(state_id, '') AS state_id,
    coalesce(e.tare, 0) AS tare, coalesce(tare_type, '') AS tare_type, coalesce(e.gi_id, 0) AS gi_id,
    coalesce(e.supplier_id, 0) AS supplier_id, coalesce(e.invdet_id, 0) AS invdet_id,
    coalesce(expiries.stored, TIMESTAMP '1970-01-01') AS expire_dt, coalesce(has_excise, false)::INT AS has_excise,
    coalesce(supplier_box_id, 0) AS supplier_box_id, coalesce(is_surplus, false)::INT AS is_surplus,
    coalesce(ext_ids, '') AS ext_ids,
    concat_ws(',',
        if(e.shk_id < 0, 'shk_id', NULL), if(e.chrt_id < 0, 'chrt_id', NULL), if(e.nm_id < 0, 'nm_id', NULL),
        if(e.dt IS NOT NULL AND instants.stored IS NULL, 'dt', NULL),
        if(e.employee_id < 0, 'employee_id', NULL), if(e.place_id < 0, 'place_id', NULL), if(e.tare < 0, 'tare', NULL),
        if(e.gi_id < 0, 'gi_id', NULL), if(e.supplier_id NOT BETWEEN 0 AND 4294967295, 'supplier_id', NULL),
        if(e.invdet_id < 0, 'invdet_id', NULL),
        if(e.expire_dt IS NOT NULL AND expiries.stored IS NULL, 'expire_dt', NULL)
    ) AS unfit_fields
FROM (SELECT 'feed' AS origin, * FROM item_events UNION ALL BY NAME SELECT 'archive' AS origin, * FROM item_archive) e
LEFT JOIN instants ON e.dt = instants.text
LEFT JOIN expiries ON e.expire_dt = expiries.text
