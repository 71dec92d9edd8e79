-- Funnel events: distinct create_time, a job, an exact stage and a valid ts.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, publisher_id, campaign_id, group_id,
           uid, utm_source, utm_medium,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS event_time
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
, per_job AS (
    SELECT date, job_id, sum(coalesce(bid, 0)) AS spend, count(*) AS clicks
    FROM ev WHERE custom_track = 'click' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY spend DESC, job_id ASC) AS rank FROM per_job
)
SELECT date, CAST(rank AS INTEGER) AS rank, job_id, CAST(spend AS DOUBLE) AS spend, clicks
FROM ranked WHERE rank <= 10
