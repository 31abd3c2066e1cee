-- The last valid message of each key.
FROM {{parsed_messages}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
