-- One row per hourly key over distinct fact rows: sums, spend/click half up, newest stamp and its company.
WITH d AS (SELECT DISTINCT * FROM events_etl)
SELECT job_id, date, hour, publisher_id,
       arg_max(company_id, (Last_Updated_At, coalesce(company_id, -9223372036854775808))) AS company_id,
       campaign_id, group_id,
       sum(unqualified) AS unqualified, sum(qualified) AS qualified, sum(conversion) AS conversion,
       sum(click) AS click,
       CASE WHEN sum(click) > 0 THEN floor((200 * sum(spend_hour) + sum(click)) / (2 * sum(click))) / 100 END AS bid_set,
       sum(spend_hour) AS spend_hour, max(Last_Updated_At) AS Last_Updated_At, 'Cassandra' AS sources
FROM d GROUP BY job_id, date, hour, publisher_id, campaign_id, group_id
