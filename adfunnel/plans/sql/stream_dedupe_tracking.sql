-- Streaming de-duplication ends with one row per create_time, as the batch job.
-- One row per create_time; re-delivered copies are equal in every column.
SELECT DISTINCT * FROM tracking
