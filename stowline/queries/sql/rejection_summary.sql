-- uses: clean_events
SELECT msg_time::DATE AS msg_date, wh_id, field_name, count(*) AS messages,
    count(*) FILTER (unfit_fields = field_name) AS sole_reason
FROM (
    SELECT *, unnest(string_split(unfit_fields, ',')) AS field_name
    FROM clean_events WHERE origin = 'feed' AND unfit_fields <> ''
)
GROUP BY ALL
