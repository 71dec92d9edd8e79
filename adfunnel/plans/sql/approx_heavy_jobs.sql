-- Jobs with more than 1% of distinct funnel events, with exact counts (within any allowed error).
WITH ev AS (
    SELECT DISTINCT create_time, job_id
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), per_job AS (SELECT job_id, count(*) AS events FROM ev GROUP BY job_id)
SELECT job_id, events FROM per_job WHERE events > 0.01 * (SELECT sum(events) FROM per_job)
