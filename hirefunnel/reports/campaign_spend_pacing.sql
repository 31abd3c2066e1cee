WITH year_clicks AS (
    FROM {{dated_history}} WHERE custom_track = 'click' AND year(ts) = 2025
), calendar AS (
    SELECT campaign_id, unnest(generate_series(min(dates), max(dates), INTERVAL 1 DAY))::DATE AS dates
    FROM year_clicks
    GROUP BY campaign_id
), daily AS (
    SELECT campaign_id, dates, count(bid) AS clicks, coalesce(sum(bid), 0)::BIGINT AS spend
    FROM calendar LEFT JOIN year_clicks USING (campaign_id, dates)
    GROUP BY ALL
)
SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY dates)::BIGINT AS cumulative_spend,
       sum(spend) OVER (PARTITION BY campaign_id, month(dates) ORDER BY dates)::BIGINT AS month_to_date_spend,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY dates ROWS 6 PRECEDING) / 7 AS seven_day_average
FROM daily
