WITH keyed AS MATERIALIZED (
    FROM {{live_events}}
    WHERE regexp_full_match(lower(create_time), '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}')
), timed AS (
    SELECT *, ('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8])::BIGINT AS ticks,
           epoch_ms(ticks // 10000 + epoch_ms(TIMESTAMP '1582-10-15')) AS repaired_ts
    FROM keyed
)
SELECT create_time, publisher_id, ts, repaired_ts,
       CASE WHEN ts IS NULL THEN 'missing' WHEN ts > repaired_ts THEN 'ahead' ELSE 'behind' END AS reason,
       date_trunc('hour', ts) IS DISTINCT FROM date_trunc('hour', repaired_ts) AS changes_hour
FROM timed
WHERE ts IS NULL OR abs(epoch_us(ts) - epoch_us(repaired_ts)) > 60000000
