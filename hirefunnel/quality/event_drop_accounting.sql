WITH outcomes AS (
    SELECT coalesce(publisher_id, 0) AS publisher_id,
           CASE WHEN job_id IS NULL THEN 'no_job'
                WHEN custom_track IS NULL THEN 'no_kind'
                WHEN custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
                    THEN if(ts IS NULL, 'no_time', 'measured')
                WHEN regexp_full_match(custom_track, ' *[A-Za-z]+ *')
                    AND lower(trim(custom_track)) IN ('click', 'conversion', 'qualified', 'unqualified')
                    THEN 'misspelled_kind'
                ELSE 'other_kind' END AS outcome,
           count(*) AS events, sum(coalesce(bid, 0))::BIGINT AS bid_total
    FROM tracking
    GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY publisher_id) AS event_share FROM outcomes
