WITH loaded_events AS (
    FROM {{dated_live}} WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
), stamps AS (
    SELECT job_id, dates, hour(ts) AS hours, publisher_id, campaign_id, group_id, max(ts) AS latest_modified_time
    FROM loaded_events
    GROUP BY ALL
)
SELECT facts.* EXCLUDE (company_id), latest_modified_time, company_id
FROM {{hourly_facts}} AS facts JOIN stamps USING (job_id, dates, hours, publisher_id, campaign_id, group_id)
