WITH changes AS (
    SELECT *, (ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id) AS fields,
           fields IS DISTINCT FROM lag(fields)
               OVER (PARTITION BY create_time ORDER BY arrived_at, partition_id, msg_offset) AS opens
    FROM {{parsed_messages}}
    WHERE is_valid
), versions AS (
    SELECT create_time, version_no, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id,
           min(arrived_at) AS valid_from, count(*) AS deliveries
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY create_time ORDER BY arrived_at, partition_id, msg_offset)::INT
               AS version_no
        FROM changes
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (deliveries),
       lead(valid_from) OVER (PARTITION BY create_time ORDER BY version_no) AS valid_to, deliveries
FROM versions
