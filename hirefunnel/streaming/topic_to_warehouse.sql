-- Everything but the stamp, which depends on how the stream is cut.
WITH loaded_events AS (FROM {{last_messages}} WHERE ts IS NOT NULL)
FROM {{hourly_facts}}
