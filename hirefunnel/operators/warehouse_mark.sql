-- The newest load stamp, or the earliest time for an empty warehouse.
SELECT coalesce(max(latest_modified_time), TIMESTAMP '1998-01-01 23:59:59') FROM {{stored_facts}}
