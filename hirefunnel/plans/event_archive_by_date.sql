SELECT if(ts < TIMESTAMP '2025-03-10', 'archive', 'live') AS store, ts::DATE AS dates, count(*) AS events,
       sum(coalesce(bid, 0))::BIGINT AS bid_total, min(create_time) AS first_key, max(create_time) AS last_key
FROM {{live_events}}
GROUP BY ALL
