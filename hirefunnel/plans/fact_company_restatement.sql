SELECT job_id, f.company_id AS old_company_id, o.company_id AS new_company_id, count(*) AS fact_rows,
       sum(if(clicks > 0, spend_hour, 0))::BIGINT AS spend, min(dates) AS first_date, max(dates) AS last_date
FROM warehouse_facts AS f JOIN {{job_owners}} AS o USING (job_id)
WHERE o.company_id IS NOT NULL AND f.company_id IS DISTINCT FROM o.company_id
GROUP BY ALL
