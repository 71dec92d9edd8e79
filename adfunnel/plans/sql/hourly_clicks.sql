-- Clicks per hourly key; NULL ids become 0 and a NULL bid costs 0.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, publisher_id, campaign_id, group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT job_id, date, hour, coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, count(*) AS click,
       floor((200 * sum(coalesce(bid, 0)) + count(*)) / (2 * count(*))) / 100 AS bid_set,
       CAST(sum(coalesce(bid, 0)) AS DOUBLE) AS spend_hour
FROM ev WHERE custom_track = 'click'
GROUP BY 1, 2, 3, 4, 5, 6
