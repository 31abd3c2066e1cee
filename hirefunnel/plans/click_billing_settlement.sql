WITH clicks AS (
    SELECT ts, job_id, coalesce(publisher_id, 0) AS publisher_id, coalesce(bid, 0) AS bid
    FROM (SELECT DISTINCT * FROM {{history_events}} WHERE custom_track = 'click' AND job_id IS NOT NULL AND ts IS NOT NULL)
), judged AS (
    SELECT *, CASE
        WHEN bid <= 0 THEN NULL
        WHEN lag(ts) OVER (PARTITION BY job_id, publisher_id, bid ORDER BY ts) >= ts - INTERVAL 1 SECOND THEN 'double'
        WHEN count(*) OVER (PARTITION BY job_id, publisher_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) >= 10
            THEN 'burst'
        WHEN bid >= 20 * median(bid::DOUBLE) FILTER (bid > 0) OVER (PARTITION BY job_id) THEN 'overpriced'
    END AS reason
    FROM clicks
)
SELECT company_id, date_trunc('month', ts)::DATE AS month_start, publisher_id, count(*) AS clicks,
       sum(bid)::BIGINT AS gross, sum(if(reason = 'double', bid, 0))::BIGINT AS double_credit,
       sum(if(reason = 'burst', bid, 0))::BIGINT AS burst_credit,
       sum(if(reason = 'overpriced', bid, 0))::BIGINT AS overpriced_credit,
       sum(if(reason IS NULL, bid, 0))::BIGINT AS net_due
FROM judged LEFT JOIN {{job_owners}} USING (job_id)
GROUP BY ALL
