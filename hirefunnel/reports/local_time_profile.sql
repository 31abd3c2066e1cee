WITH cells AS (
    SELECT publisher_id, isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', ts)) AS wall_clock FROM {{dated_history}})
    WHERE custom_track IN ('click', 'conversion')
    GROUP BY ALL
)
SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY publisher_id), 0) AS click_share FROM cells
