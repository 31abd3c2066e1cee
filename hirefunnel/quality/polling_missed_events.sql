WITH events AS (
    SELECT *, date_trunc('minute', arrived_at) AS poll
    FROM {{parsed_messages}}
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY arrived_at, partition_id, msg_offset) = 1
)
SELECT create_time, ts, job_id, custom_track, bid, arrived_at,
       date_trunc('second', max(ts) OVER earlier_polls) AS mark
FROM events
WINDOW earlier_polls AS (ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY ts < mark AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
