-- Everything but the new key, which is not fixed bit by bit.
SELECT partition_id, msg_offset, arrived_at AS ts,
       if(json_exists(doc, '$.job_id'), job_id, 0) AS job_id,
       if(json_exists(doc, '$.custom_track'), custom_track, '') AS custom_track,
       if(json_exists(doc, '$.bid'), bid, 0) AS bid,
       if(json_exists(doc, '$.campaign_id'), campaign_id, 0) AS campaign_id,
       if(json_exists(doc, '$.group_id'), group_id, 0) AS group_id,
       if(json_exists(doc, '$.publisher_id'), publisher_id, 0) AS publisher_id
FROM {{parsed_messages}}
WHERE doc IS NOT NULL AND (doc ->> '$.create_time') IS NULL
