SELECT column_name, column_value, count(*) AS events
FROM (SELECT COLUMNS(* EXCLUDE (create_time, ts))::VARCHAR FROM tracking)
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (job_id, custom_track, bid, campaign_id, group_id, publisher_id))
GROUP BY ALL
