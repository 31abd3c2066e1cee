SELECT partition_id, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_messages,
       make_timestamp(epoch_us(lag(arrived_at) OVER along)) AS arrived_before,
       make_timestamp(epoch_us(arrived_at)) AS arrived_after
FROM topic_messages
WINDOW along AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_messages > 0
