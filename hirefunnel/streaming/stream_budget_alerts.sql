WITH running AS (
    SELECT campaign_id, dates, ts, sum(bid) OVER (PARTITION BY campaign_id, dates ORDER BY ts)::BIGINT AS so_far
    FROM {{dated_live}}
    WHERE custom_track = 'click'
)
SELECT campaign_id, dates, threshold, min(ts) AS reached_at, arg_min(so_far, ts) AS spend
FROM (SELECT *, unnest([50, 500, 5000]) AS threshold FROM running)
WHERE so_far >= threshold
GROUP BY ALL
