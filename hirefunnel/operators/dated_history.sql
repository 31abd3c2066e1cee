-- History events with a job and a time, unknown numbers as 0.
SELECT create_time, ts, job_id, custom_track, coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id, ts::DATE AS dates
FROM {{history_events}}
WHERE job_id IS NOT NULL AND ts IS NOT NULL
