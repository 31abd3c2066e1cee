SELECT partition_id, time_bucket(INTERVAL 10 MINUTES, arrived_at) AS window_start, count(*) AS messages,
       count(*) FILTER (NOT is_valid) AS rejected, count(*) FILTER (is_valid AND ts IS NULL) AS undated,
       count(*) FILTER (is_valid AND ts < arrived_at - INTERVAL 60 SECONDS) AS late,
       count(*) FILTER (is_valid AND ts > arrived_at + INTERVAL 60 SECONDS) AS early,
       max(ts) FILTER (is_valid) AS newest_ts
FROM {{parsed_messages}}
GROUP BY ALL
