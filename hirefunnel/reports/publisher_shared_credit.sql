WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS event_no FROM {{dated_history}} WHERE custom_track IN ('click', 'conversion')
), shares AS (
    SELECT coalesce(k.publisher_id, a.publisher_id) AS publisher_id,
           1 / count(*) OVER (PARTITION BY a.event_no) AS share
    FROM (FROM events WHERE custom_track = 'conversion') AS a
    LEFT JOIN (FROM events WHERE custom_track = 'click') AS k
        ON k.job_id = a.job_id AND k.ts BETWEEN a.ts - INTERVAL 24 HOURS AND a.ts
)
SELECT publisher_id, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS reported_conversions,
       coalesce(max(credit), 0) AS credited_conversions
FROM events LEFT JOIN (SELECT publisher_id, fsum(share) AS credit FROM shares GROUP BY ALL) USING (publisher_id)
GROUP BY ALL
