-- Company creation date and hour in UTC.
SELECT id AS company_id, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(created_date AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM company
