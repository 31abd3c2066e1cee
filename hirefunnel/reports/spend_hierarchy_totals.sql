SELECT (4 - bit_count(grouping(company_id, campaign_id, group_id, job_id)))::INT AS depth,
       company_id, campaign_id, group_id, job_id, sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversions,
       sum(qualified_application)::BIGINT AS qualified, sum(disqualified_application)::BIGINT AS unqualified,
       sum(if(clicks > 0, spend_hour, 0))::BIGINT AS spend, count(DISTINCT publisher_id) AS publishers
FROM (SELECT DISTINCT * FROM warehouse_facts)
GROUP BY ROLLUP (company_id, campaign_id, group_id, job_id)
HAVING count(*) > 0
