WITH parts AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, if(clicks > 0, spend_hour, 0) AS spend_hour,
           clicks, conversion, qualified_application, disqualified_application, false AS is_new
    FROM (SELECT DISTINCT * FROM warehouse_facts)
    UNION ALL
    SELECT job_id, dates, hour(ts)::INT, publisher_id, campaign_id, group_id, if(custom_track = 'click', bid, 0),
           (custom_track = 'click')::INT, (custom_track = 'conversion')::INT, (custom_track = 'qualified')::INT,
           (custom_track = 'unqualified')::INT, true
    FROM {{dated_live}}
    WHERE ts > {{warehouse_mark}} AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, sum(spend_hour)::BIGINT AS spend_hour,
       sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversion,
       sum(qualified_application)::BIGINT AS qualified_application,
       sum(disqualified_application)::BIGINT AS disqualified_application,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM parts
GROUP BY ALL
