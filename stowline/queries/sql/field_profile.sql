-- uses: declared_fields, item_payloads, item_cells
SELECT name AS field_name, (SELECT count(payload) FROM item_payloads) - count(state) AS absent,
    count(*) FILTER (state = 'json_null') AS json_null, count(*) FILTER (state = 'mistyped') AS mistyped,
    count(*) FILTER (state = 'filled') AS filled, count(DISTINCT value ->> '$') FILTER (state = 'filled') AS distinct_values
FROM declared_fields LEFT JOIN item_cells USING (name)
GROUP BY name
