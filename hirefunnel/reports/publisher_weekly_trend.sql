WITH weekly AS (
    SELECT publisher_id, date_trunc('week', dates)::DATE AS week_start, sum(clicks) AS clicks, sum(spend_hour) AS spend
    FROM (SELECT DISTINCT * FROM warehouse_facts)
    WHERE dates IS NOT NULL AND clicks > 0
    GROUP BY ALL
)
SELECT w.publisher_id, w.week_start, w.clicks::BIGINT AS clicks, w.spend::BIGINT AS spend,
       coalesce(p.clicks, 0)::BIGINT AS previous_clicks, coalesce(p.spend, 0)::BIGINT AS previous_spend,
       w.clicks / sum(w.clicks) OVER (PARTITION BY w.week_start) AS click_share,
       (w.clicks - p.clicks) * p.spend / p.clicks AS volume_effect,
       (w.spend * p.clicks - p.spend * w.clicks) / p.clicks AS price_effect
FROM weekly AS w LEFT JOIN weekly AS p ON p.publisher_id = w.publisher_id AND p.week_start = w.week_start - 7
