-- The newest valid event time over every row of the log.
SELECT max(CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END) AS source_high_water
FROM tracking
