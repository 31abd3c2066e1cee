SELECT m.create_time, if(s.create_time IS NULL, 'missing', 'different') AS status,
       if(s.create_time IS NULL, NULL, concat_ws(',',
           if(m.bid IS DISTINCT FROM s.bid, 'bid', NULL),
           if(m.campaign_id IS DISTINCT FROM s.campaign_id, 'campaign_id', NULL),
           if(m.custom_track IS DISTINCT FROM s.custom_track, 'custom_track', NULL),
           if(m.group_id IS DISTINCT FROM s.group_id, 'group_id', NULL),
           if(m.job_id IS DISTINCT FROM s.job_id, 'job_id', NULL),
           if(m.publisher_id IS DISTINCT FROM s.publisher_id, 'publisher_id', NULL),
           if(m.ts IS DISTINCT FROM s.ts, 'ts', NULL)
       )) AS differing_fields,
       partition_id, msg_offset
FROM {{last_messages}} AS m LEFT JOIN {{live_events}} AS s ON m.create_time = s.create_time
WHERE differing_fields IS DISTINCT FROM ''
