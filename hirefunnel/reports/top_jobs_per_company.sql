WITH weekly AS (
    SELECT company_id, date_trunc('week', dates)::DATE AS week_start, job_id,
           count(*) FILTER (custom_track = 'qualified') AS qualified,
           count(*) FILTER (custom_track = 'click') AS clicks,
           sum(if(custom_track = 'click', bid, 0))::BIGINT AS spend
    FROM {{dated_history}} JOIN {{job_owners}} USING (job_id)
    WHERE company_id IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, week_start,
       row_number() OVER (PARTITION BY company_id, week_start ORDER BY qualified DESC, spend, job_id)::INT AS place,
       job_id, qualified, clicks, spend
FROM weekly
WHERE qualified > 0
QUALIFY place <= 3
