WITH cells AS (
    SELECT *, min(dates) OVER (PARTITION BY column_name, value) AS first_date,
           count(value) OVER (PARTITION BY dates, column_name, value) AS frequency
    FROM (SELECT ts::DATE AS dates, COLUMNS(* EXCLUDE (create_time, ts))::VARCHAR
          FROM {{history_events}} WHERE ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (job_id, custom_track, bid, campaign_id, group_id, publisher_id))
)
SELECT dates, column_name, count(*) AS events, count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (value IN ('0', '')) AS zero_values, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) FILTER (dates = first_date) AS new_values, max(frequency) AS top_value_events
FROM cells
GROUP BY ALL
