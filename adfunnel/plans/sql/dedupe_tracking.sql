-- One row per create_time; re-delivered copies are equal in every column.
SELECT DISTINCT * FROM tracking
