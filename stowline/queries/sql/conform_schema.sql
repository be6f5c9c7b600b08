-- uses: clean_events
SELECT * EXCLUDE (origin, msg_time, readable, office_id, wh_id) REPLACE (
    greatest(shk_id, 0) AS shk_id, greatest(chrt_id, 0) AS chrt_id, greatest(nm_id, 0) AS nm_id,
    greatest(employee_id, 0) AS employee_id, greatest(place_id, 0) AS place_id, greatest(tare, 0) AS tare,
    greatest(gi_id, 0) AS gi_id, if(supplier_id BETWEEN 0 AND 4294967295, supplier_id, 0) AS supplier_id,
    greatest(invdet_id, 0) AS invdet_id
)
FROM clean_events WHERE origin = 'archive'
