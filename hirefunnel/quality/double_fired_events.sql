SELECT create_time, lag(create_time) OVER along AS previous_key, job_id, publisher_id, custom_track, bid, ts,
       epoch_us(ts) - epoch_us(lag(ts) OVER along) AS gap_micros
FROM {{dated_live}}
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
WINDOW along AS (PARTITION BY job_id, publisher_id, custom_track, bid ORDER BY ts, create_time)
QUALIFY gap_micros <= 1000000
