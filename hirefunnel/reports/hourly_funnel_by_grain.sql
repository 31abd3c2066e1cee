WITH grains AS (
    SELECT job_id, dates, hour(ts)::INT AS hours, publisher_id, campaign_id, group_id,
           sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend_hour,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversion,
           count(*) FILTER (custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (custom_track = 'unqualified') AS disqualified_application
    FROM {{dated_history}}
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       sign(spend_hour) * ((200 * abs(spend_hour) + clicks) // nullif(2 * clicks, 0)) / 100 AS bid_set,
       spend_hour, clicks, conversion, qualified_application, disqualified_application, company_id
FROM grains LEFT JOIN {{job_owners}} USING (job_id)
