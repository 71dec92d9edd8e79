-- Each application with the last click of its user on its job in the seven days before.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, publisher_id, campaign_id, uid,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS moment
    FROM visit_log
    WHERE job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), credited AS (
    SELECT a.create_time, a.moment, max(c.moment) AS clicked,
           arg_max(coalesce(c.publisher_id, 0), (c.moment, c.create_time)) AS publisher_id,
           arg_max(coalesce(c.campaign_id, 0), (c.moment, c.create_time)) AS campaign_id
    FROM ev a LEFT JOIN ev c ON c.custom_track = 'click' AND c.uid = a.uid AND c.job_id = a.job_id
         AND c.moment <= a.moment AND c.moment >= a.moment - INTERVAL 7 DAY
    WHERE a.custom_track = 'qualified' GROUP BY 1, 2
)
SELECT CASE WHEN clicked IS NOT NULL THEN publisher_id END AS publisher_id,
       CASE WHEN clicked IS NOT NULL THEN campaign_id END AS campaign_id,
       count(*) AS applications, avg(epoch(moment) - epoch(clicked)) AS mean_seconds
FROM credited GROUP BY 1, 2
