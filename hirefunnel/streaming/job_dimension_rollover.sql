WITH newest_facts AS (
    FROM warehouse_facts QUALIFY latest_modified_time = max(latest_modified_time) OVER (PARTITION BY job_id)
), dimensions AS (
    SELECT true AS is_earlier, job_id, min(company_id) AS company_id FROM newest_facts GROUP BY job_id
    UNION ALL
    SELECT false, id, company_id FROM job
)
SELECT job_id, dates, company_id,
       count(*) FILTER (custom_track = 'click') AS clicks, count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
       sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend
FROM (SELECT *, ts < TIMESTAMP '2025-03-10' AS is_earlier FROM {{dated_live}})
LEFT JOIN dimensions USING (is_earlier, job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL
