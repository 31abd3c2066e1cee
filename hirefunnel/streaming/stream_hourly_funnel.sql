SELECT date_trunc('hour', ts) AS hour_start, job_id, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(*) FILTER (custom_track = 'qualified') AS qualified,
       count(*) FILTER (custom_track = 'unqualified') AS unqualified,
       coalesce(sum(bid) FILTER (custom_track = 'click'), 0)::BIGINT AS spend
FROM (
    SELECT DISTINCT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
    FROM {{parsed_messages}}
    WHERE is_valid AND ts BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR
)
WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL
