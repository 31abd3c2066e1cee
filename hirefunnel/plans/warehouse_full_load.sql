WITH loaded_events AS {{history_events}}
SELECT * EXCLUDE (company_id), (SELECT max(ts) FROM loaded_events) AS latest_modified_time, company_id
FROM {{hourly_facts}}
