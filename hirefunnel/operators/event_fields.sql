-- The enclosing statement's `documents`, with the event columns read from their JSON `doc`.
SELECT *, regexp_full_match(create_time, '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}') IS TRUE
       AS is_valid
FROM (
    SELECT *,
        CASE WHEN json_type(doc, '$.create_time') = 'VARCHAR' THEN lower(doc ->> '$.create_time') END AS create_time,
        CASE
            WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:\d\d){2}(\.\d+)?')
                THEN try_cast(doc ->> '$.ts' AS TIMESTAMP)
            WHEN regexp_full_match(
                doc ->> '$.ts', '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)'
            ) THEN make_timestamp(epoch_us(try_cast(doc ->> '$.ts' AS TIMESTAMPTZ)))
        END AS ts,
        CASE WHEN json_type(doc, '$.job_id') LIKE '%INT' THEN try_cast(doc ->> '$.job_id' AS BIGINT) END AS job_id,
        CASE WHEN json_type(doc, '$.custom_track') = 'VARCHAR' THEN doc ->> '$.custom_track' END AS custom_track,
        CASE WHEN json_type(doc, '$.bid') LIKE '%INT' THEN try_cast(doc ->> '$.bid' AS INT) END AS bid,
        CASE WHEN json_type(doc, '$.campaign_id') LIKE '%INT' THEN try_cast(doc ->> '$.campaign_id' AS BIGINT) END
            AS campaign_id,
        CASE WHEN json_type(doc, '$.group_id') LIKE '%INT' THEN try_cast(doc ->> '$.group_id' AS BIGINT) END
            AS group_id,
        CASE WHEN json_type(doc, '$.publisher_id') LIKE '%INT' THEN try_cast(doc ->> '$.publisher_id' AS BIGINT) END
            AS publisher_id
    FROM documents
)
