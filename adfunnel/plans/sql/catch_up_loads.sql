-- Backlog after the checkpoint c in six-hour slices (c + 6h*i, c + 6h*(i+1)]; each slice is a load
-- stamped with its newest taken ts; keys with stage events only.
WITH c AS (
    SELECT CAST(coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AT TIME ZONE 'UTC' AS TIMESTAMP) AS c
    FROM events_etl
), taken AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS event_time
    FROM tracking
    WHERE job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND strptime(ts, '%Y-%m-%d %H:%M:%S') > (SELECT c FROM c)
), sliced AS (
    SELECT *, CAST(floor((epoch_us(event_time) - epoch_us((SELECT c FROM c)) - 1) / 21600000000) AS BIGINT) AS slice
    FROM taken
), stamps AS (SELECT slice, max(event_time) AS s FROM sliced GROUP BY slice
), agg AS (
    SELECT slice, job_id, date, hour, publisher_id, campaign_id, group_id,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'click') AS click,
           sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click') AS spend
    FROM sliced GROUP BY ALL
)
SELECT a.job_id, a.date, a.hour, a.publisher_id, j.company_id, a.campaign_id, a.group_id,
       nullif(a.unqualified, 0) AS unqualified, nullif(a.qualified, 0) AS qualified,
       nullif(a.conversion, 0) AS conversion, nullif(a.click, 0) AS click,
       CASE WHEN a.click > 0 THEN floor((200 * a.spend + a.click) / (2 * a.click)) / 100 END AS bid_set,
       CAST(a.spend AS DOUBLE) AS spend_hour, s.s AS Last_Updated_At, 'Cassandra' AS sources
FROM agg a JOIN stamps s USING (slice) LEFT JOIN job j ON j.id = a.job_id
WHERE a.unqualified + a.qualified + a.conversion + a.click > 0
