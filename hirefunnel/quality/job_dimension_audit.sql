WITH listed AS (
    SELECT id AS job_id, count(*) AS listings, count(DISTINCT company_id) AS owners,
           list(coalesce(campaign_id, 0)) AS campaigns, list(coalesce(group_id, 0)) AS ad_groups
    FROM job
    GROUP BY id
), counts AS (
    SELECT job_id, coalesce(listings, 0) AS dimension_rows, coalesce(owners, 0) AS companies,
           count(create_time) AS events,
           count(*) FILTER (campaign_id <> 0 AND NOT list_contains(campaigns, campaign_id)) AS campaign_mismatches,
           count(*) FILTER (group_id <> 0 AND NOT list_contains(ad_groups, group_id)) AS group_mismatches
    FROM (FROM tracking WHERE job_id IS NOT NULL) FULL JOIN listed USING (job_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN dimension_rows = 0 THEN 'unknown' WHEN dimension_rows > 1 THEN 'repeated'
               WHEN companies = 0 THEN 'no_company' WHEN events = 0 THEN 'idle' ELSE 'ok' END AS status
FROM counts
