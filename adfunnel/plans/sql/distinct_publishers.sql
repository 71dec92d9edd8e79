-- Each non-NULL publisher id once.
SELECT DISTINCT id AS publisher_id FROM master_publisher WHERE id IS NOT NULL
