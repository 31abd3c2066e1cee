WITH counts AS (
    SELECT window_start, job_id, count(*) AS clicks, sum(bid)::BIGINT AS spend
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {{dated_live}}
        WHERE custom_track = 'click'
    )
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, job_id)::INT AS place,
       job_id, clicks, spend
FROM counts
QUALIFY place <= 5
