-- Unfilled per-stage hourly aggregates merged by full outer joins on the six keys (plain equality,
-- so keys with a NULL id never merge), matched to companies created in the same date and hour.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, publisher_id, campaign_id, group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), c AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS click,
           CASE WHEN count(bid) > 0 THEN floor((200 * sum(bid) + count(bid)) / (2 * count(bid))) / 100 END AS bid_set,
           CAST(sum(bid) AS DOUBLE) AS spend_hour
    FROM ev WHERE custom_track = 'click' GROUP BY ALL
), v AS (SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS conversion
         FROM ev WHERE custom_track = 'conversion' GROUP BY ALL
), q AS (SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS qualified
         FROM ev WHERE custom_track = 'qualified' GROUP BY ALL
), u AS (SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS unqualified
         FROM ev WHERE custom_track = 'unqualified' GROUP BY ALL
), m AS (
    SELECT coalesce(c.job_id, v.job_id, q.job_id, u.job_id) AS job_id,
           coalesce(c.date, v.date, q.date, u.date) AS date,
           coalesce(c.hour, v.hour, q.hour, u.hour) AS hour,
           coalesce(c.publisher_id, v.publisher_id, q.publisher_id, u.publisher_id) AS publisher_id,
           coalesce(c.campaign_id, v.campaign_id, q.campaign_id, u.campaign_id) AS campaign_id,
           coalesce(c.group_id, v.group_id, q.group_id, u.group_id) AS group_id,
           u.unqualified, q.qualified, v.conversion, c.click, c.bid_set, c.spend_hour
    FROM c
    FULL OUTER JOIN v ON c.job_id = v.job_id AND c.date = v.date AND c.hour = v.hour
         AND c.publisher_id = v.publisher_id AND c.campaign_id = v.campaign_id AND c.group_id = v.group_id
    FULL OUTER JOIN q ON coalesce(c.job_id, v.job_id) = q.job_id AND coalesce(c.date, v.date) = q.date
         AND coalesce(c.hour, v.hour) = q.hour AND coalesce(c.publisher_id, v.publisher_id) = q.publisher_id
         AND coalesce(c.campaign_id, v.campaign_id) = q.campaign_id AND coalesce(c.group_id, v.group_id) = q.group_id
    FULL OUTER JOIN u ON coalesce(c.job_id, v.job_id, q.job_id) = u.job_id AND coalesce(c.date, v.date, q.date) = u.date
         AND coalesce(c.hour, v.hour, q.hour) = u.hour AND coalesce(c.publisher_id, v.publisher_id, q.publisher_id) = u.publisher_id
         AND coalesce(c.campaign_id, v.campaign_id, q.campaign_id) = u.campaign_id
         AND coalesce(c.group_id, v.group_id, q.group_id) = u.group_id
), ch AS (
    SELECT id AS company_id, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS date,
           CAST(hour(created_date AT TIME ZONE 'UTC') AS INTEGER) AS hour
    FROM company WHERE created_date IS NOT NULL
)
SELECT m.job_id, m.date, m.hour, m.publisher_id, m.campaign_id, m.group_id, ch.company_id,
       CAST(m.unqualified AS BIGINT) AS unqualified, CAST(m.qualified AS BIGINT) AS qualified,
       CAST(m.conversion AS BIGINT) AS conversion, CAST(m.click AS BIGINT) AS click, m.bid_set, m.spend_hour
FROM m LEFT JOIN ch ON m.date = ch.date AND m.hour = ch.hour
