WITH fields AS (
    SELECT arrived_at, field.key AS field_name, last(field.type ORDER BY field.id) AS parsed_type
    FROM (SELECT partition_id, msg_offset, arrived_at, doc FROM {{parsed_messages}}), json_each(doc) AS field
    GROUP BY partition_id, msg_offset, arrived_at, field.key
)
SELECT field_name,
       CASE WHEN parsed_type = 'VARCHAR' THEN 'string' WHEN parsed_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(parsed_type) END AS json_type,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('create_time', 'ts', 'job_id', 'custom_track', 'bid', 'campaign_id', 'group_id', 'publisher_id')
           AS in_schema
FROM fields
GROUP BY ALL
