WITH facts AS (
    SELECT latest_modified_time, company_id, f AS whole_row,
           (job_id, dates, hours, publisher_id, campaign_id, group_id) AS grain,
           min(latest_modified_time) OVER (PARTITION BY job_id, dates, hours, publisher_id, campaign_id, group_id)
               AS opened
    FROM {{stored_facts}} AS f
)
SELECT latest_modified_time, count(*) AS fact_rows, count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(DISTINCT grain) AS grains,
       count(DISTINCT grain) FILTER (opened < latest_modified_time) AS continued_grains,
       count(*) FILTER (company_id IS NULL) AS rows_without_company,
       (epoch_us(latest_modified_time) - epoch_us(lag(latest_modified_time) OVER (ORDER BY latest_modified_time)))
           // 1000000 AS seconds_since_previous
FROM facts
GROUP BY latest_modified_time
