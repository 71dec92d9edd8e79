-- Distinct events naming a job id that the job dimension lacks; times only from valid ts.
WITH ev AS (
    SELECT DISTINCT create_time, job_id,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM tracking WHERE job_id IS NOT NULL
)
SELECT job_id, count(*) AS events, min(event_time) AS first_ts, max(event_time) AS last_ts
FROM ev WHERE job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
