WITH events AS {{dated_live}}
SELECT create_time, job_id, publisher_id, ts
FROM events AS a
WHERE custom_track = 'conversion' AND NOT EXISTS (
    FROM events AS k
    WHERE k.custom_track = 'click' AND k.job_id = a.job_id AND k.publisher_id = a.publisher_id
      AND k.ts BETWEEN a.ts - INTERVAL 30 MINUTES AND a.ts
)
