WITH days AS (
    SELECT job_id, dates, campaign_id
    FROM {{dated_history}}
    WHERE job_id <> 0 AND campaign_id <> 0 AND ts >= TIMESTAMP '1998-01-01 23:59:59'
    GROUP BY job_id, dates, campaign_id
    QUALIFY row_number() OVER (PARTITION BY job_id, dates ORDER BY count(*) DESC, max(ts) DESC, campaign_id DESC) = 1
), moves AS (
    SELECT *, lag(campaign_id) OVER (PARTITION BY job_id ORDER BY dates) AS previous_campaign_id
    FROM days
    QUALIFY campaign_id IS DISTINCT FROM previous_campaign_id
)
SELECT job_id, row_number() OVER along AS period_no, campaign_id, previous_campaign_id, dates AS valid_from,
       lead(dates) OVER along AS valid_to
FROM moves
WINDOW along AS (PARTITION BY job_id ORDER BY dates)
