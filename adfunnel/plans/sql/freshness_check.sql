-- Both high-water marks and whether the log is ahead of the warehouse.
WITH s AS (
    SELECT max(CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END) AS source_high_water
    FROM tracking
), k AS (
    SELECT CAST(coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AT TIME ZONE 'UTC' AS TIMESTAMP) AS sink_high_water
    FROM events_etl
)
SELECT source_high_water, sink_high_water, coalesce(source_high_water > sink_high_water, false) AS log_ahead
FROM s, k
