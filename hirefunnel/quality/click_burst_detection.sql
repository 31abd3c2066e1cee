WITH densities AS (
    SELECT job_id, coalesce(publisher_id, 0) AS publisher_id, ts::DATE AS dates, coalesce(bid, 0) AS bid,
           count(*) OVER (PARTITION BY job_id, coalesce(publisher_id, 0) ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
               AS density
    FROM (SELECT DISTINCT * FROM {{history_events}})
    WHERE custom_track = 'click' AND job_id IS NOT NULL AND ts IS NOT NULL
)
SELECT job_id, publisher_id, dates, count(*) AS clicks, count(*) FILTER (density >= 10) AS suspect_clicks,
       (sum(bid) FILTER (density >= 10))::BIGINT AS suspect_spend, max(density) AS peak_density
FROM densities
GROUP BY ALL
HAVING suspect_clicks > 0
