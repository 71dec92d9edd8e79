-- Clicks and spend per publisher (NULL as 0) and event date over distinct funnel click events.
WITH ev AS (
    SELECT DISTINCT create_time, bid, coalesce(publisher_id, 0) AS publisher_id, CAST(substr(ts, 1, 10) AS DATE) AS date
    FROM tracking
    WHERE job_id IS NOT NULL AND custom_track = 'click'
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT publisher_id, date, count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS DOUBLE) AS spend FROM ev GROUP BY 1, 2
