WITH timelines AS (
    SELECT job_id, list({'ts': ts, 'kind': custom_track, 'bid': bid}) AS events,
           min(ts) FILTER (custom_track = 'click') AS first_click
    FROM {{dated_history}}
    WHERE ts >= TIMESTAMP '1998-01-01 23:59:59'
    GROUP BY job_id
    HAVING first_click IS NOT NULL
), applied AS (
    SELECT *, list_min([e.ts FOR e IN events IF e.kind = 'conversion' AND e.ts >= first_click]) AS first_conversion
    FROM timelines
), judged AS (
    SELECT *, list_min([e.ts FOR e IN events IF e.kind = 'qualified' AND e.ts >= first_conversion]) AS first_qualified
    FROM applied
)
SELECT job_id, first_click, first_conversion, first_qualified,
       list_min([e.ts FOR e IN events IF e.kind = 'interview_scheduled' AND e.ts >= first_qualified])
           AS first_interview,
       list_count([first_click, first_conversion, first_qualified, first_interview])::INT AS stages,
       list_sum([e.bid FOR e IN events IF e.kind = 'click' AND e.ts <= first_qualified])::BIGINT AS spend_to_qualified
FROM judged
