WITH checked AS (
    SELECT *, concat_ws(',',
        if(bid IS NULL AND (doc ->> '$.bid') IS NOT NULL, 'bid', NULL),
        if(campaign_id IS NULL AND (doc ->> '$.campaign_id') IS NOT NULL, 'campaign_id', NULL),
        if(custom_track IS NULL AND (doc ->> '$.custom_track') IS NOT NULL, 'custom_track', NULL),
        if(group_id IS NULL AND (doc ->> '$.group_id') IS NOT NULL, 'group_id', NULL),
        if(job_id IS NULL AND (doc ->> '$.job_id') IS NOT NULL, 'job_id', NULL),
        if(publisher_id IS NULL AND (doc ->> '$.publisher_id') IS NOT NULL, 'publisher_id', NULL),
        if(ts IS NULL AND (doc ->> '$.ts') IS NOT NULL, 'ts', NULL)
    ) AS ill_typed
    FROM {{parsed_messages}}
)
SELECT partition_id, msg_offset,
       CASE WHEN value_bytes = 0 THEN 'empty' WHEN doc IS NULL THEN 'not_object'
            WHEN (doc ->> '$.create_time') IS NULL THEN 'no_key' WHEN NOT is_valid THEN 'bad_key'
            ELSE 'bad_field' END AS reason,
       if(is_valid, ill_typed, NULL) AS bad_fields, value_bytes
FROM checked
WHERE NOT is_valid OR ill_typed <> ''
