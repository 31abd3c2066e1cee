WITH placements AS (
    SELECT publisher_id, job_id, sum(clicks) AS k, sum(conversion) AS c, sum(qualified_application) AS q,
           sum(disqualified_application) AS u, sum(if(clicks > 0, spend_hour, 0)) AS s
    FROM (SELECT DISTINCT * FROM warehouse_facts)
    GROUP BY ALL
)
SELECT publisher_id, count(*) AS jobs, sum(k)::BIGINT AS clicks, sum(c)::BIGINT AS conversions,
       sum(q)::BIGINT AS qualified, sum(u)::BIGINT AS unqualified, sum(s)::BIGINT AS spend,
       spend / nullif(sum(sum(s)) OVER (), 0) AS spend_share, spend / nullif(clicks, 0) AS cost_per_click,
       qualified / nullif(qualified + unqualified, 0) AS qualified_share,
       spend / nullif(qualified, 0) AS cost_per_qualified, median(s / q) FILTER (q > 0) AS median_job_cost
FROM placements
GROUP BY publisher_id
