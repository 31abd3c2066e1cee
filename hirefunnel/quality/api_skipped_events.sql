SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id,
       count(DISTINCT response_id) OVER same_key AS responses, min(fetched_at) OVER same_key AS first_fetched_at
FROM {{feed_items}}
WHERE is_valid
WINDOW same_key AS (PARTITION BY create_time)
QUALIFY min(place) OVER same_key > 1
    AND row_number() OVER (PARTITION BY create_time ORDER BY fetched_at DESC, response_id DESC, place) = 1
