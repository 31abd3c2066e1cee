WITH touches AS (
    SELECT *, max(ts) FILTER (custom_track = 'conversion') OVER (PARTITION BY job_id, publisher_id) AS last_conversion,
           coalesce(ts > last_conversion, true) AS is_idle
    FROM {{dated_history}}
)
SELECT job_id, publisher_id, last_conversion, max(ts) FILTER (is_idle) AS last_click,
       count(*) FILTER (is_idle) AS idle_clicks, (sum(bid) FILTER (is_idle))::BIGINT AS idle_spend,
       sum(bid)::BIGINT AS total_spend
FROM touches
WHERE custom_track = 'click'
GROUP BY ALL
HAVING idle_clicks >= 10
