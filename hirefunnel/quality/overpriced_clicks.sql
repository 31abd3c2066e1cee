WITH paid AS (
    SELECT *, median(bid::DOUBLE) OVER (PARTITION BY job_id) AS usual_bid
    FROM {{dated_history}}
    WHERE custom_track = 'click' AND bid > 0
)
SELECT job_id, publisher_id, dates, usual_bid, count(*) AS clicks, sum(bid)::BIGINT AS spend,
       sum(bid - usual_bid) AS excess_spend
FROM paid
WHERE bid >= 20 * usual_bid
GROUP BY ALL
