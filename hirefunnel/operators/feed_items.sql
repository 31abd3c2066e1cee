-- Every item of every feed response that is a JSON array, numbered from 1, with the event columns.
WITH arrays AS MATERIALIZED (
    SELECT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, body
    FROM api_responses
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\[')
), documents AS (
    SELECT response_id, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS doc
    FROM (SELECT *, json_extract(body, '$[*]') AS items FROM arrays)
)
FROM {{event_fields}}
