-- Every time text of the feed and the archive, in UTC and on the destination's clock; null if it is invalid.
-- uses: item_events
SELECT text,
    CASE WHEN part.y <> '0000' AND part.h <= '23' AND part.m <= '59' AND part.s <= '59' AND abs(zone_minutes) <= 18 * 60 THEN
        try(make_date(part.y::INT, part.mo::INT, part.d::INT))
        + to_hours(('0' || part.h)::INT) + to_minutes(('0' || part.m)::INT - zone_minutes) + to_seconds(('0' || part.s)::INT)
        + to_microseconds(rpad(part.f, 6, '0')::INT)
    END AS utc,
    date_trunc('second', utc + INTERVAL 3 HOUR) AS stored
FROM (
    SELECT *, (('0' || part.zh)::INT * 60 + ('0' || part.zm)::INT) * if(part.sign = '-', -1, 1) AS zone_minutes
    FROM (
        SELECT text,
            regexp_extract(
                regexp_replace(text, '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)($|[Z+-])', '\1-\2-\3T\4:\5:\6\7'),
                '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|([+-])(\d\d):?([0-5]\d))?)?$',
                ['y', 'mo', 'd', 'h', 'm', 's', 'f', 'sign', 'zh', 'zm']
            ) AS part
        FROM (
            SELECT dt AS text FROM item_events
            UNION SELECT dt FROM item_archive
            UNION SELECT correction_dt FROM item_archive
        )
    )
)
