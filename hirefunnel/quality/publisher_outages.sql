WITH hourly AS (
    SELECT publisher_id, date_trunc('hour', ts) AS hour_start, count(*) AS events
    FROM {{history_events}}
    WHERE publisher_id <> 0 AND ts >= TIMESTAMP '1998-01-01 23:59:59'
    GROUP BY ALL
), spans AS (
    SELECT publisher_id, hour_start AS last_active,
           lead(hour_start) OVER (PARTITION BY publisher_id ORDER BY hour_start) AS resumed_at
    FROM hourly
), cells AS (
    SELECT s.*, hour(hour_start) AS time_of_day, hour_start > last_active AS is_silent, max(hour_start) AS last_hour,
           sum(if(h.publisher_id = s.publisher_id, events, 0)) AS own,
           sum(if(h.publisher_id = s.publisher_id, 0, events)) AS others
    FROM spans AS s JOIN hourly AS h ON hour_start >= last_active AND hour_start < coalesce(resumed_at, 'infinity')
    GROUP BY ALL
), gaps AS (
    SELECT *, sum(own) OVER alike AS all_own, sum(others) OVER alike AS all_others
    FROM cells
    WINDOW alike AS (PARTITION BY publisher_id, time_of_day)
    QUALIFY is_silent
), outages AS (
    FROM gaps
    QUALIFY round(sum(others * all_own / nullif(all_others - others, 0)) OVER (PARTITION BY publisher_id, last_active), 6)
        >= 20
), estimates AS (
    SELECT *, others * all_own / coalesce(nullif(all_others - sum(others) OVER (PARTITION BY publisher_id, time_of_day), 0),
                                          nullif(all_others - others, 0)) AS expected
    FROM outages
)
SELECT publisher_id, last_active + INTERVAL 1 HOUR AS silent_from, resumed_at,
       coalesce(date_diff('hour', last_active, resumed_at) - 1, date_diff('hour', last_active, max(last_hour)))
           AS silent_hours,
       sum(expected) AS expected_events
FROM estimates
GROUP BY publisher_id, last_active, resumed_at
