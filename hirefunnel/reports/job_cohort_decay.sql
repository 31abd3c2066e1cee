WITH aged AS (
    SELECT job_id, bid, date_trunc('week', min(dates) OVER (PARTITION BY job_id))::DATE AS cohort_week,
           ((dates - cohort_week) // 7)::INT AS age_weeks
    FROM {{dated_history}}
    WHERE custom_track = 'click' AND ts >= TIMESTAMP '1998-01-01 23:59:59'
)
SELECT cohort_week, age_weeks, cohort_jobs, count(DISTINCT job_id) AS active_jobs, count(*) AS clicks,
       sum(bid)::BIGINT AS spend, active_jobs / cohort_jobs AS active_share
FROM aged JOIN (SELECT cohort_week, count(DISTINCT job_id) AS cohort_jobs FROM aged GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, age_weeks, cohort_jobs
