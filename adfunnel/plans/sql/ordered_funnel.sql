-- Every click, conversion and application of a user on a job that follow each other within seven days.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, uid, custom_track, epoch(strptime(ts, '%Y-%m-%d %H:%M:%S')) AS t
    FROM visit_log
    WHERE job_id IS NOT NULL AND uid IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), firsts AS (
    SELECT c.job_id, c.uid, c.t AS clicked, v.t AS converted
    FROM ev c JOIN ev v ON c.job_id = v.job_id AND c.uid = v.uid AND v.t BETWEEN c.t AND c.t + 604800
    WHERE c.custom_track = 'click' AND v.custom_track = 'conversion'
), wholes AS (
    SELECT f.job_id, f.uid, min(q.t - f.clicked) AS seconds
    FROM firsts f JOIN ev q ON f.job_id = q.job_id AND f.uid = q.uid AND q.t BETWEEN f.converted AND f.clicked + 604800
    WHERE q.custom_track = 'qualified' GROUP BY 1, 2
), users AS (
    SELECT job_id, uid, count(*) FILTER (custom_track = 'click') AS clicks, count(*) FILTER (custom_track = 'qualified') AS applications
    FROM ev GROUP BY 1, 2
)
SELECT u.job_id, count(*) FILTER (clicks > 0) AS clicked, count(f.uid) AS converted, count(w.uid) AS qualified,
       count(*) FILTER (applications > 0 AND w.uid IS NULL) AS strayed, avg(w.seconds) AS mean_seconds
FROM users u LEFT JOIN (SELECT DISTINCT job_id, uid FROM firsts) f USING (job_id, uid) LEFT JOIN wholes w USING (job_id, uid)
GROUP BY 1
