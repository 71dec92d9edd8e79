-- The newest load stamp, or the default checkpoint for an empty table.
SELECT coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AS sink_high_water FROM events_etl
