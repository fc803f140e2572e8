WITH members AS (
    SELECT appended_at, member.key AS field_name, arg_max(member.type, member.id) AS stored_type
    FROM {{log_objects}}, json_each(body) member
    GROUP BY log_partition, log_offset, appended_at, field_name
)
SELECT field_name,
    CASE
        WHEN stored_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN stored_type = 'VARCHAR' THEN 'string'
        ELSE lower(stored_type)
    END AS json_type,
    count(*) AS message_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    field_name IN ('user_id', 'event_type', 'product_id', 'timestamp', 'price') AS in_schema
FROM members
GROUP BY ALL
