WITH events AS (
    SELECT *, 1 + (ts > TIMESTAMP '2025-02-10 12:30:00')::INT + (ts > TIMESTAMP '2025-02-24 12:30:00')::INT AS run
    FROM {{history_events}}
    WHERE ts > TIMESTAMP '1998-01-01 23:59:59'
), facts AS (
    (WITH loaded_events AS (FROM events WHERE run = 1) SELECT *, 1 AS run FROM {{hourly_facts}})
    UNION ALL
    (WITH loaded_events AS (FROM events WHERE run = 2) SELECT *, 2 AS run FROM {{hourly_facts}})
    UNION ALL
    (WITH loaded_events AS (FROM events WHERE run = 3) SELECT *, 3 AS run FROM {{hourly_facts}})
)
SELECT facts.* EXCLUDE (company_id, run), mark AS latest_modified_time, company_id
FROM facts JOIN (SELECT run, max(ts) AS mark FROM events GROUP BY run) USING (run)
