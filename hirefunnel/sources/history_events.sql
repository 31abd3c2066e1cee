-- The event history, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM tracking
