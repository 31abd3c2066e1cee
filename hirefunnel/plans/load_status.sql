WITH marks AS (
    SELECT date_trunc('second', {{warehouse_mark}}) AS low, date_trunc('second', max(ts)) AS high FROM {{live_events}}
)
SELECT strftime(high, '%Y-%m-%d %H:%M:%S') AS source_mark, strftime(low, '%Y-%m-%d %H:%M:%S') AS warehouse_mark,
       coalesce(high > low, false) AS has_new_data, date_diff('second', low, high) AS lag_seconds,
       (SELECT count(*) FROM {{live_events}} WHERE ts >= low) AS pending_events,
       (SELECT count(*) FROM {{live_events}} WHERE date_trunc('second', ts) = low) AS boundary_events,
       (SELECT count(*) FROM tracking_live WHERE ts IS NULL) AS undated_events
FROM marks
