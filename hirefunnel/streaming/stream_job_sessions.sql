WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY job_id, publisher_id ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM {{dated_live}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id, publisher_id ORDER BY ts) AS spell FROM gaps
)
SELECT job_id, publisher_id, min(ts) AS first_event, max(ts) AS last_event, count(*) AS events,
       count(*) FILTER (custom_track = 'click') AS clicks, count(*) FILTER (custom_track = 'conversion') AS conversions,
       sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend
FROM numbered
GROUP BY job_id, publisher_id, spell
