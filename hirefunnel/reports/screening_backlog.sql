WITH RECURSIVE daily AS (
    SELECT job_id, ts::DATE AS dates, count(*) FILTER (custom_track = 'conversion') AS applications,
           count(*) FILTER (custom_track <> 'conversion') AS verdicts,
           row_number() OVER (PARTITION BY job_id ORDER BY ts::DATE) AS day_no
    FROM (SELECT DISTINCT * FROM {{history_events}})
    WHERE job_id IS NOT NULL AND ts IS NOT NULL AND custom_track IN ('conversion', 'qualified', 'unqualified')
    GROUP BY job_id, ts::DATE
), queue AS (
    SELECT DISTINCT job_id, 0::BIGINT AS day_no, 0::BIGINT AS backlog, 0::BIGINT AS surplus_verdicts FROM daily
    UNION ALL
    SELECT d.job_id, d.day_no, greatest(q.backlog + applications - verdicts, 0),
           greatest(verdicts - applications - q.backlog, 0)
    FROM queue AS q JOIN daily AS d ON d.job_id = q.job_id AND d.day_no = q.day_no + 1
)
SELECT * EXCLUDE (day_no) FROM daily JOIN queue USING (job_id, day_no)
