WITH marks AS (
    SELECT date_trunc('second', {{warehouse_mark}}) AS low, date_trunc('second', max(ts)) AS high FROM {{live_events}}
), loaded_events AS (
    FROM {{live_events}} WHERE ts >= (SELECT low FROM marks WHERE high > low)
)
SELECT * EXCLUDE (company_id), (SELECT high FROM marks) AS latest_modified_time, company_id
FROM {{hourly_facts}}
