-- Messages by the schema id of their frame.
WITH messages AS (
    SELECT 'workorder' AS feed, * FROM workorder_messages
    UNION ALL SELECT 'material', * FROM material_messages
    UNION ALL SELECT 'operator', * FROM operator_messages
    UNION ALL SELECT 'schedule', * FROM schedule_messages
), frames AS (
    SELECT *, nullif(regexp_extract(hex(payload), '^00(.{8})', 1), '') AS id_digits FROM messages
)
SELECT feed, site_id, coalesce(('0x' || id_digits)::BIGINT, -1) AS schema_id, count(*) AS messages,
       sum(if(id_digits IS NULL, 0, octet_length(payload) - 5))::BIGINT AS body_bytes,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM frames
GROUP BY ALL
