WITH placements AS (
    SELECT job_id, publisher_id, count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           count(*) OVER (PARTITION BY publisher_id) AS jobs
    FROM tracking
    WHERE job_id <> 0 AND publisher_id <> 0
    GROUP BY job_id, publisher_id
    HAVING clicks > 0
)
SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, count(*) AS shared_jobs,
       count(*) / (max(a.jobs) + max(b.jobs) - count(*)) AS overlap,
       count(*) FILTER (a.conversions * b.clicks > b.conversions * a.clicks) AS a_wins,
       count(*) FILTER (a.conversions * b.clicks < b.conversions * a.clicks) AS b_wins
FROM placements AS a JOIN placements AS b ON a.job_id = b.job_id AND a.publisher_id < b.publisher_id
GROUP BY ALL
