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
SELECT ev.job_id, count(*) AS events,
       count(*) FILTER (WHERE ev.campaign_id IS DISTINCT FROM j.campaign_id) AS campaign_mismatches,
       count(*) FILTER (WHERE ev.group_id IS DISTINCT FROM j.group_id) AS group_mismatches
FROM ev JOIN job j ON j.id = ev.job_id
GROUP BY ev.job_id
