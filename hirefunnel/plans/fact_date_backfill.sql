WITH loaded_events AS (
    FROM {{history_events}} WHERE ts::DATE BETWEEN DATE '2025-02-10' AND DATE '2025-02-16'
)
FROM {{stored_facts}} WHERE dates IS NULL OR dates NOT BETWEEN DATE '2025-02-10' AND DATE '2025-02-16'
UNION ALL BY NAME
SELECT *, {{warehouse_mark}} AS latest_modified_time FROM {{hourly_facts}}
