SELECT job_id, coalesce(publisher_id, 0) AS publisher_id, last(bid ORDER BY ts, create_time) AS bid,
       coalesce(last(campaign_id ORDER BY ts, create_time), 0) AS campaign_id, max(ts) AS seen_at,
       min(bid) AS lowest_bid, max(bid) AS highest_bid
FROM {{live_events}}
WHERE custom_track = 'click' AND job_id IS NOT NULL AND ts IS NOT NULL AND bid IS NOT NULL
GROUP BY ALL
