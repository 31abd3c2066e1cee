-- The warehouse, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(latest_modified_time)) AS latest_modified_time) FROM warehouse_facts
