-- uses: timed_archive, instants
SELECT shk_id, event_local, msg_partition, msg_offset, state_id, place_id, utc AS corrected_utc,
    count(*) OVER (PARTITION BY shk_id, event_local) AS messages
FROM timed_archive LEFT JOIN instants ON correction_dt = text
WHERE shk_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY shk_id, event_local ORDER BY utc DESC NULLS LAST, msg_time DESC, msg_partition DESC, msg_offset DESC
)
