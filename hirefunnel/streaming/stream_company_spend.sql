SELECT company_id, dates, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend, max(ts) AS last_event
FROM {{dated_live}} LEFT JOIN {{job_owners}} USING (job_id)
WHERE custom_track IN ('click', 'conversion')
GROUP BY ALL
