-- Every topic message, with `doc` if it is a JSON object, and with the event columns.
WITH documents AS MATERIALIZED (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           coalesce(octet_length(value), 0) AS value_bytes,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
)
FROM {{event_fields}}
