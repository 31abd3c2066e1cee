WITH job_days AS (
    SELECT job_id, ln(avg(bid)) - avg(ln(avg(bid))) OVER (PARTITION BY job_id) AS x,
           ln(count(*)) - avg(ln(count(*))) OVER (PARTITION BY job_id) AS y
    FROM {{dated_history}}
    WHERE custom_track = 'click' AND bid > 0
    GROUP BY job_id, dates
)
SELECT company_id, count(DISTINCT job_id) AS jobs, count(*) AS observations,
       CASE WHEN sum(x * x) < 1e-9 THEN NULL WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM job_days JOIN {{job_owners}} USING (job_id)
WHERE company_id IS NOT NULL
GROUP BY company_id
