WITH stored AS (
    FROM {{feed_items}}
    WHERE place = 1 AND is_valid
    QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY fetched_at DESC, response_id DESC) = 1
), loaded_events AS (
    FROM stored WHERE ts >= TIMESTAMP '1998-01-01 23:59:59'
)
SELECT * EXCLUDE (company_id), (SELECT date_trunc('second', max(ts)) FROM stored) AS latest_modified_time, company_id
FROM {{hourly_facts}}
