WITH spends AS (
    SELECT job_id, sum(bid)::BIGINT AS spend
    FROM tracking
    WHERE custom_track = 'click' AND job_id IS NOT NULL
    GROUP BY job_id
    HAVING spend > 0
)
SELECT job_id, spend, row_number() OVER ranking AS place,
       sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(spend) OVER ranking - spend) < 80 * sum(spend) OVER () THEN 'A'
            WHEN 100 * (sum(spend) OVER ranking - spend) < 95 * sum(spend) OVER () THEN 'B' ELSE 'C' END AS tier
FROM spends
WINDOW ranking AS (ORDER BY spend DESC, job_id)
