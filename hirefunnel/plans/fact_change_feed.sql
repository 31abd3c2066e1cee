-- Each version of an event counts from its minute until that of the next. States are counted afresh, not carried on.
WITH versions AS (
    SELECT *, date_trunc('minute', arrived_at) AS valid_from,
           lead(date_trunc('minute', arrived_at), 1, 'infinity') OVER (
               PARTITION BY create_time ORDER BY arrived_at, partition_id, msg_offset) AS valid_to
    FROM {{parsed_messages}}
    WHERE is_valid
), events AS (
    SELECT {job_id: job_id, dates: ts::DATE, hours: hour(ts)::INT, publisher_id: coalesce(publisher_id, 0),
            campaign_id: coalesce(campaign_id, 0), group_id: coalesce(group_id, 0)} AS grain,
           custom_track, coalesce(bid, 0) AS bid, valid_from, valid_to
    FROM versions
    WHERE ts IS NOT NULL AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
), moments AS (
    SELECT DISTINCT grain, unnest([valid_from, valid_to]) AS feed_minute FROM events
), states AS (
    SELECT m.grain, feed_minute,
           [count(*) FILTER (custom_track = 'click'), count(*) FILTER (custom_track = 'conversion'),
            count(*) FILTER (custom_track = 'qualified'), count(*) FILTER (custom_track = 'unqualified'),
            sum(if(custom_track = 'click', bid, 0))::BIGINT] AS figures
    FROM moments AS m
    LEFT JOIN events AS e ON e.grain = m.grain AND valid_from <= feed_minute AND feed_minute < valid_to
    WHERE isfinite(feed_minute)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(figures, 1, [0, 0, 0, 0, 0]) OVER (PARTITION BY grain ORDER BY feed_minute) AS earlier FROM states
)
SELECT feed_minute, unnest(grain),
       CASE WHEN earlier = [0, 0, 0, 0, 0] THEN 'insert' WHEN figures = [0, 0, 0, 0, 0] THEN 'delete' ELSE 'update' END
           AS operation,
       figures[1] AS clicks, figures[2] AS conversion, figures[3] AS qualified_application,
       figures[4] AS disqualified_application, figures[5] AS spend_hour, figures[5] - earlier[5] AS spend_change
FROM steps
WHERE figures <> earlier
