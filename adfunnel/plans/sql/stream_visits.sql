-- A visit starts at an event that no event of the same user precedes by 30 minutes or less.
WITH ev AS (
    SELECT DISTINCT create_time, uid, job_id, custom_track, strptime(ts, '%Y-%m-%d %H:%M:%S') AS t FROM visit_log
    WHERE uid IS NOT NULL AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM ev WINDOW w AS (PARTITION BY uid ORDER BY t, create_time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY t, create_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT uid, min(t) AS visit_start, max(t) AS visit_end, count(*) AS events,
       count(*) FILTER (custom_track = 'click') AS clicks, count(*) FILTER (custom_track = 'qualified') AS qualified,
       count(DISTINCT job_id) AS jobs
FROM numbered GROUP BY uid, visit
