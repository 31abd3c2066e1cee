WITH events AS (
    SELECT * REPLACE (nullif(campaign_id, 0) AS campaign_id, nullif(group_id, 0) AS group_id)
    FROM {{history_events}}
    WHERE job_id <> 0
), campaigns AS (
    SELECT *,
           (SELECT o.campaign_id FROM events AS o
            WHERE o.job_id = e.job_id AND o.ts <= e.ts AND o.campaign_id IS NOT NULL
            ORDER BY o.ts DESC, o.campaign_id LIMIT 1) AS seen_campaign,
           (SELECT min(nullif(j.campaign_id, 0)) FROM job AS j WHERE j.id = e.job_id) AS listed_campaign
    FROM events AS e
    WHERE campaign_id IS NULL OR group_id IS NULL
), groups AS (
    SELECT *,
           (SELECT o.group_id FROM events AS o
            WHERE o.job_id = e.job_id AND o.campaign_id = e.campaign AND o.ts <= e.ts AND o.group_id IS NOT NULL
            ORDER BY o.ts DESC, o.group_id LIMIT 1) AS seen_group,
           (SELECT min(nullif(j.group_id, 0)) FROM job AS j WHERE j.id = e.job_id AND j.campaign_id = e.campaign)
               AS listed_group
    FROM (SELECT *, coalesce(campaign_id, seen_campaign, listed_campaign) AS campaign FROM campaigns) AS e
)
SELECT create_time, ts, job_id, custom_track, bid, campaign AS campaign_id,
       CASE WHEN campaign_id IS NOT NULL THEN 'own' WHEN seen_campaign IS NOT NULL THEN 'event'
            WHEN listed_campaign IS NOT NULL THEN 'dimension' ELSE 'none' END AS campaign_source,
       coalesce(group_id, seen_group, listed_group) AS group_id,
       CASE WHEN group_id IS NOT NULL THEN 'own' WHEN seen_group IS NOT NULL THEN 'event'
            WHEN listed_group IS NOT NULL THEN 'dimension' ELSE 'none' END AS group_source
FROM groups
