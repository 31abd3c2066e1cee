-- Everything but the surrogate keys.
SELECT facts.job_id, facts.company_id, owners.company_id AS current_company_id, owners.job_id IS NULL AS inferred,
       publisher_id, campaign_id, group_id, dates, hours, isodow(dates)::INT AS weekday,
       sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversion,
       sum(qualified_application)::BIGINT AS qualified_application,
       sum(disqualified_application)::BIGINT AS disqualified_application,
       sum(if(clicks > 0, spend_hour, 0))::BIGINT AS spend
FROM (SELECT DISTINCT * FROM warehouse_facts) AS facts
LEFT JOIN {{job_owners}} AS owners ON owners.job_id = facts.job_id
GROUP BY ALL
