WITH messages AS {{parsed_messages}}, gaps AS (
    SELECT publisher_id, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY publisher_id ORDER BY arrived_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM messages))) - epoch_us(arrived_at) AS micros
    FROM messages
    WHERE is_valid AND publisher_id <> 0
)
SELECT publisher_id, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM gaps
WHERE micros > 3 * 3600 * 1000000::BIGINT
