WITH everything AS (
    SELECT *, false AS is_live FROM {{history_events}} UNION ALL SELECT *, true FROM {{live_events}}
), origins AS (
    SELECT create_time,
           CASE WHEN bool_and(is_live) THEN 'live' WHEN bool_or(is_live) THEN 'both' ELSE 'history' END AS origin,
           count(DISTINCT (ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id)) AS versions
    FROM everything
    GROUP BY create_time
)
SELECT * EXCLUDE (is_live)
FROM everything JOIN origins USING (create_time)
QUALIFY row_number() OVER (
    PARTITION BY create_time
    ORDER BY is_live DESC, ts DESC, job_id DESC, custom_track DESC, bid DESC, campaign_id DESC, group_id DESC,
             publisher_id DESC
) = 1
