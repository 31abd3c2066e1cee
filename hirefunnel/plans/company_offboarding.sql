WITH owners AS {{job_owners}}, leaver AS (
    SELECT company_id FROM owners WHERE company_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, company_id LIMIT 1
), its_jobs AS (
    SELECT job_id FROM owners WHERE company_id = (FROM leaver)
), stored(store, dates, amount, leaves) AS (
    SELECT 'tracking', ts::DATE, bid::BIGINT, job_id IN (FROM its_jobs) FROM {{history_events}}
    UNION ALL
    SELECT 'tracking_live', ts::DATE, bid, job_id IN (FROM its_jobs) FROM {{live_events}}
    UNION ALL
    SELECT 'warehouse_facts', dates, spend_hour,
           company_id = (FROM leaver) OR (company_id IS NULL AND job_id IN (FROM its_jobs))
    FROM warehouse_facts
    UNION ALL
    SELECT 'job', NULL, 0, company_id = (FROM leaver) OR id IN (FROM its_jobs) FROM job
)
SELECT store, dates, (FROM leaver) AS company_id,
       count(*) FILTER (leaves) AS erased_rows, count(*) FILTER (leaves IS NOT TRUE) AS kept_rows,
       coalesce(sum(amount) FILTER (leaves), 0)::BIGINT AS erased_amount,
       coalesce(sum(amount) FILTER (leaves IS NOT TRUE), 0)::BIGINT AS kept_amount
FROM stored
GROUP BY store, dates
