-- Everything but the number of batches, which depends on how the stream is cut.
SELECT partition_id, count(*) AS messages, count(*) FILTER (is_valid) AS accepted,
       count(*) FILTER (NOT is_valid) AS rejected, sum(value_bytes)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{parsed_messages}}
GROUP BY ALL
