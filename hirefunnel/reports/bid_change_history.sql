WITH changes AS (
    SELECT job_id, coalesce(publisher_id, 0) AS publisher_id, ts, bid,
           bid IS DISTINCT FROM lag(bid) OVER (PARTITION BY job_id, coalesce(publisher_id, 0) ORDER BY ts, bid) AS opens
    FROM {{history_events}}
    WHERE custom_track = 'click' AND job_id IS NOT NULL AND ts IS NOT NULL AND bid IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY job_id, publisher_id ORDER BY ts, bid)::BIGINT AS period_no
    FROM changes
)
SELECT job_id, publisher_id, period_no, bid, lag(bid) OVER along AS previous_bid, count(*) AS clicks,
       min(ts) AS valid_from, lead(min(ts)) OVER along AS valid_to
FROM numbered
GROUP BY job_id, publisher_id, period_no, bid
WINDOW along AS (PARTITION BY job_id, publisher_id ORDER BY period_no)
