SELECT shk_id, id_kind, element ->> '$' AS id_value, min(dt) AS first_dt
FROM (
    SELECT shk_id, dt, member.key AS id_kind,
        unnest(if(member.type = 'ARRAY', json_extract(member.value, '$[*]'), [member.value])) AS element
    FROM (SELECT *, if(json_valid(ext_ids), ext_ids, 'null') AS note FROM item_loads WHERE shk_id <> 0),
        json_each(note) AS member
    WHERE json_type(note) = 'OBJECT'
)
WHERE json_type(element) = 'VARCHAR' OR regexp_full_match(element::VARCHAR, '-?\d+')
GROUP BY ALL
