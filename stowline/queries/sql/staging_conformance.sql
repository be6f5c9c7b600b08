-- uses: clean_events
SELECT column_name, present - coalesce(refused, 0) AS conforming,
    (SELECT count(*) FROM item_archive) - present AS defaulted, coalesce(refused, 0) AS invalid
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM item_archive) ON COLUMNS(*) INTO NAME column_name VALUE present)
SEMI JOIN (DESCRIBE item_loads) USING (column_name)
LEFT JOIN (
    SELECT column_name, count(*) AS refused
    FROM clean_events, unnest(string_split(unfit_fields, ',')) AS unfit(column_name)
    WHERE origin = 'archive' GROUP BY ALL
) USING (column_name)
