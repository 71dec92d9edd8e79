-- Per load stamp: rows, distinct rows, and clicks, spend and hour range over distinct rows.
WITH d AS (SELECT DISTINCT * FROM events_etl)
SELECT e.Last_Updated_At, e.rows, d.distinct_rows, d.clicks, d.spend, d.first_hour, d.last_hour
FROM (SELECT Last_Updated_At, count(*) AS rows FROM events_etl GROUP BY 1) e
JOIN (SELECT Last_Updated_At, count(*) AS distinct_rows,
             CAST(coalesce(sum(click), 0) AS BIGINT) AS clicks, coalesce(sum(spend_hour), 0) AS spend,
             min(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS first_hour,
             max(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS last_hour
      FROM d GROUP BY 1) d USING (Last_Updated_At)
