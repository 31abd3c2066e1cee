WITH amounts AS (
    SELECT company_id, dates, publisher_id, clicks, spend_hour
    FROM (SELECT DISTINCT * FROM warehouse_facts)
    WHERE dates IS NOT NULL AND clicks > 0
    UNION ALL BY NAME
    SELECT company_id, dates, publisher_id, bid
    FROM {{dated_live}} LEFT JOIN {{job_owners}} USING (job_id)
    WHERE custom_track = 'click' AND ts > {{warehouse_mark}}
)
SELECT company_id, date_trunc('month', dates)::DATE AS month_start, publisher_id,
       coalesce(sum(clicks), 0)::BIGINT AS loaded_clicks, coalesce(sum(spend_hour), 0)::BIGINT AS loaded_spend,
       count(bid) AS pending_clicks, coalesce(sum(bid), 0)::BIGINT AS pending_spend,
       loaded_spend + pending_spend AS total_spend
FROM amounts
GROUP BY company_id, month_start, publisher_id
