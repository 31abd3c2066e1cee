SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       sign(spend) * ((200 * abs(spend) + clicks) // nullif(2 * clicks, 0)) / 100 AS bid_set,
       spend::BIGINT AS spend_hour, clicks, conversion, qualified_application, disqualified_application,
       latest_modified_time, company_id
FROM (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           coalesce(sum(spend_hour) FILTER (clicks > 0), 0) AS spend, sum(clicks)::BIGINT AS clicks,
           sum(conversion)::BIGINT AS conversion, sum(qualified_application)::BIGINT AS qualified_application,
           sum(disqualified_application)::BIGINT AS disqualified_application,
           max(latest_modified_time) AS latest_modified_time,
           first(company_id ORDER BY latest_modified_time DESC, company_id NULLS LAST) AS company_id
    FROM (SELECT DISTINCT * FROM {{stored_facts}})
    GROUP BY ALL
)
