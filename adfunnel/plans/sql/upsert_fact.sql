-- The fact table after merging one incremental load by hourly key: distinct existing rows plus the
-- new load's rows, summed per key; company re-read from job; newest stamp.
WITH c AS (
    SELECT coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AS c FROM events_etl
), taken AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour,
           CAST(strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time
    FROM tracking
    WHERE job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND CAST(strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) > (SELECT CAST(c AT TIME ZONE 'UTC' AS TIMESTAMP) FROM c)
), stamp AS (SELECT max(event_time) AS s FROM taken
), agg AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'click') AS click,
           sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click') AS spend
    FROM taken GROUP BY ALL
), new_rows AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
           nullif(unqualified, 0) AS unqualified, nullif(qualified, 0) AS qualified,
           nullif(conversion, 0) AS conversion, nullif(click, 0) AS click,
           CAST(spend AS DOUBLE) AS spend_hour, (SELECT s FROM stamp) AS Last_Updated_At
    FROM agg WHERE unqualified + qualified + conversion + click > 0
), old_rows AS (
    SELECT DISTINCT job_id, date, hour, publisher_id, campaign_id, group_id, unqualified, qualified,
           conversion, click, spend_hour, CAST(Last_Updated_At AT TIME ZONE 'UTC' AS TIMESTAMP) AS Last_Updated_At,
           company_id, bid_set, sources
    FROM events_etl
), allrows AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id, unqualified, qualified, conversion, click,
           spend_hour, Last_Updated_At FROM old_rows
    UNION ALL SELECT * FROM new_rows
), merged AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
           sum(unqualified) AS unqualified, sum(qualified) AS qualified, sum(conversion) AS conversion,
           sum(click) AS click, sum(spend_hour) AS spend_hour, max(Last_Updated_At) AS Last_Updated_At
    FROM allrows GROUP BY ALL
)
SELECT m.job_id, m.date, m.hour, m.publisher_id, j.company_id, m.campaign_id, m.group_id,
       CAST(m.unqualified AS BIGINT) AS unqualified, CAST(m.qualified AS BIGINT) AS qualified,
       CAST(m.conversion AS BIGINT) AS conversion, CAST(m.click AS BIGINT) AS click,
       CASE WHEN m.click > 0 THEN floor((200 * m.spend_hour + m.click) / (2 * m.click)) / 100 END AS bid_set,
       m.spend_hour, m.Last_Updated_At, 'Cassandra' AS sources
FROM merged m LEFT JOIN job j ON j.id = m.job_id
