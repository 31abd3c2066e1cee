SELECT company_id, dates, count(DISTINCT job_id) AS jobs, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(*) FILTER (custom_track = 'qualified') AS qualified,
       count(*) FILTER (custom_track = 'unqualified') AS unqualified,
       sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend,
       conversions / nullif(clicks, 0) AS conversion_rate, spend / nullif(qualified, 0) AS cost_per_qualified
FROM {{dated_history}} LEFT JOIN {{job_owners}} USING (job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY company_id, dates
