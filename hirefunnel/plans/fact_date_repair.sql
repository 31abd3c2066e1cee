-- From the events before and after the topic's changes, without going through facts or the job dimension.
WITH due AS (
    WITH loaded_events AS (FROM {{event_stream_ingest}} WHERE ts <= (SELECT max(ts) FROM {{live_events}}))
    SELECT *, 1 AS sign FROM {{kind_rollup}}
), loaded AS (
    WITH loaded_events AS (FROM {{live_events}} WHERE ts > TIMESTAMP '1998-01-01 23:59:59')
    SELECT *, -1 AS sign FROM {{kind_rollup}}
), kinds AS (
    SELECT dates, [job_id, hours, publisher_id, campaign_id, group_id] AS grain, custom_track,
           sum(sign * events) AS events, sum(sign * spend_hour) AS bids, bool_or(sign < 0) AS was_loaded
    FROM (FROM due UNION ALL FROM loaded)
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY ALL
)
SELECT dates, count(DISTINCT grain) FILTER (events <> 0 OR bids <> 0) AS changed_grains,
       sum(events)::BIGINT AS added_events, sum(if(custom_track = 'click', bids, 0))::BIGINT AS added_spend
FROM kinds
GROUP BY dates
HAVING changed_grains > 0 AND (bool_or(was_loaded) OR dates > DATE '1998-01-01')
