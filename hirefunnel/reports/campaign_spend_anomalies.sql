WITH daily AS (
    SELECT campaign_id, dates, sum(bid)::BIGINT AS spend
    FROM {{dated_history}} WHERE custom_track = 'click' GROUP BY ALL
), usual AS (
    SELECT campaign_id, median(spend::DOUBLE) AS median_spend, mad(spend::DOUBLE) AS median_deviation
    FROM daily
    GROUP BY campaign_id
    HAVING count(*) >= 7
)
SELECT *, (spend - median_spend) / nullif(median_deviation, 0) AS score
FROM daily JOIN usual USING (campaign_id)
WHERE abs(spend - median_spend) > 5 * median_deviation
