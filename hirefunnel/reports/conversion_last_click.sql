WITH events AS {{dated_live}}
SELECT a.create_time, a.job_id, a.publisher_id, a.ts, k.create_time AS click_key, k.ts AS click_ts, k.bid AS click_bid
FROM (FROM events WHERE custom_track = 'conversion') AS a
LEFT JOIN (FROM events WHERE custom_track = 'click') AS k
    ON k.job_id = a.job_id AND k.publisher_id = a.publisher_id AND k.ts BETWEEN a.ts - INTERVAL 24 HOURS AND a.ts
QUALIFY row_number() OVER (PARTITION BY a.create_time ORDER BY k.ts DESC, k.create_time DESC) = 1
