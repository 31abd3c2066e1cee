WITH events AS (
    SELECT *, min(ts) FILTER (custom_track = 'click') OVER (PARTITION BY job_id) AS started, max(ts) OVER () AS ended
    FROM {{dated_history}}
    WHERE ts >= TIMESTAMP '1998-01-01 23:59:59'
), waits AS (
    SELECT min(ts) FILTER (custom_track = 'qualified' AND ts >= started) AS reached_at,
           ((epoch_us(coalesce(reached_at, ended)) - epoch_us(started)) // 86400000000)::INT AS wait_days
    FROM events
    WHERE started IS NOT NULL
    GROUP BY job_id, started, ended
), steps AS (
    SELECT wait_days, sum(count(*)) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk, count(reached_at) AS reached,
           count(*) - count(reached_at) AS censored
    FROM waits
    GROUP BY wait_days
)
SELECT *, product(1 - reached / at_risk) OVER (ORDER BY wait_days) AS still_waiting FROM steps
