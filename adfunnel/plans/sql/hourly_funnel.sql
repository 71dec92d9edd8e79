-- Hourly funnel per key from distinct, valid funnel events, merged from per-stage aggregates
-- by full outer joins. bid_set is spend/click rounded half up (exact for whole-number bids).
WITH ev AS (
    SELECT DISTINCT create_time, ts, job_id, custom_track, bid,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), keyed AS (
    SELECT job_id, CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour,
           publisher_id, campaign_id, group_id, custom_track, coalesce(bid, 0) AS bid
    FROM ev
), c AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
           count(*) AS click, sum(bid) AS spend FROM keyed WHERE custom_track = 'click'
    GROUP BY ALL
), v AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS conversion
    FROM keyed WHERE custom_track = 'conversion' GROUP BY ALL
), q AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS qualified
    FROM keyed WHERE custom_track = 'qualified' GROUP BY ALL
), u AS (
    SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS unqualified
    FROM keyed WHERE custom_track = 'unqualified' GROUP BY ALL
)
SELECT job_id, date, hour, publisher_id, campaign_id, group_id,
       CAST(u.unqualified AS BIGINT) AS unqualified, CAST(q.qualified AS BIGINT) AS qualified,
       CAST(v.conversion AS BIGINT) AS conversion, CAST(c.click AS BIGINT) AS click,
       floor((200 * c.spend + c.click) / (2 * c.click)) / 100 AS bid_set,
       CAST(c.spend AS DOUBLE) AS spend_hour
FROM c
FULL OUTER JOIN v USING (job_id, date, hour, publisher_id, campaign_id, group_id)
FULL OUTER JOIN q USING (job_id, date, hour, publisher_id, campaign_id, group_id)
FULL OUTER JOIN u USING (job_id, date, hour, publisher_id, campaign_id, group_id)
