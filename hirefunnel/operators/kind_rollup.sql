-- Count, bid sum and mean bid per kind and grain of the enclosing statement's `loaded_events`.
SELECT *, sign(spend_hour) * ((200 * abs(spend_hour) + events) // (2 * events)) / 100 AS bid_set
FROM (
    SELECT custom_track, job_id, ts::DATE AS dates, hour(ts)::INT AS hours, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           count(*) AS events, sum(coalesce(bid, 0))::BIGINT AS spend_hour
    FROM loaded_events
    WHERE job_id IS NOT NULL AND custom_track IS NOT NULL
    GROUP BY ALL
)
