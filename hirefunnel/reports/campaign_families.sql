WITH RECURSIVE members AS (
    FROM (SELECT job_id, campaign_id FROM tracking UNION SELECT id, campaign_id FROM job)
    WHERE job_id <> 0 AND campaign_id <> 0
), links AS (
    SELECT DISTINCT a.campaign_id, b.campaign_id AS other FROM members AS a JOIN members AS b USING (job_id)
), reach AS (
    FROM links
    UNION
    SELECT reach.campaign_id, links.other FROM reach JOIN links ON reach.other = links.campaign_id
), families AS (
    SELECT campaign_id, min(other) AS family_id FROM reach GROUP BY campaign_id
), sizes AS (
    SELECT family_id, count(DISTINCT campaign_id) AS family_campaigns, count(DISTINCT job_id) AS family_jobs
    FROM families JOIN members USING (campaign_id)
    GROUP BY family_id
), spends AS (
    SELECT family_id, sum(bid)::BIGINT AS spend
    FROM families JOIN tracking USING (campaign_id)
    WHERE custom_track = 'click' AND job_id IS NOT NULL
    GROUP BY family_id
)
SELECT campaign_id, family_id, family_campaigns, family_jobs, coalesce(spend, 0) AS family_spend
FROM families JOIN sizes USING (family_id) LEFT JOIN spends USING (family_id)
