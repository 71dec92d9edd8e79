-- Per-stage hourly aggregates with NULL ids as groups; the click mean skips NULL bids.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, publisher_id, campaign_id, group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT job_id, date, hour, publisher_id, campaign_id, group_id, custom_track AS stage, count(*) AS events,
       CASE WHEN custom_track = 'click' AND count(bid) > 0
            THEN floor((200 * sum(bid) + count(bid)) / (2 * count(bid))) / 100 END AS bid_set,
       CASE WHEN custom_track = 'click' THEN CAST(sum(bid) AS DOUBLE) END AS spend_hour
FROM ev GROUP BY job_id, date, hour, publisher_id, campaign_id, group_id, custom_track
