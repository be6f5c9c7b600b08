-- Two-field messages parsed.
SELECT msg_partition, msg_offset, msg_time, msg_value, payload IS NOT NULL AS readable,
    CASE WHEN json_type(payload, 'shk_id') LIKE '%BIGINT' THEN try_cast(payload ->> 'shk_id' AS BIGINT) END AS shk_id,
    CASE WHEN json_type(payload, 'chrt_id') LIKE '%BIGINT' THEN try_cast(payload ->> 'chrt_id' AS BIGINT) END AS chrt_id,
    shk_id IS NULL AND (payload ->> 'shk_id') IS NOT NULL
        OR chrt_id IS NULL AND (payload ->> 'chrt_id') IS NOT NULL AS mistyped
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS payload
    FROM (SELECT *, try(decode(msg_value)) AS text FROM pair_topic)
)
