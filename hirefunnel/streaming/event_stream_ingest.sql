SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM (FROM {{live_events}} UNION ALL BY NAME FROM {{parsed_messages}} WHERE is_valid)
QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
