-- Funnel events by posting age in days (event day minus the job's UTC creation day).
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, CAST(substr(ts, 1, 10) AS DATE) AS date
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), a AS (
    SELECT ev.*, date_diff('day', CAST(j.created_date AT TIME ZONE 'UTC' AS DATE), ev.date) AS age
    FROM ev LEFT JOIN job j ON j.id = ev.job_id
)
SELECT CASE WHEN age IS NULL OR age < 0 THEN '(unknown)' WHEN age >= 90 THEN '90+ days'
            WHEN age >= 30 THEN '30-89 days' WHEN age >= 14 THEN '14-29 days'
            WHEN age >= 7 THEN '7-13 days' ELSE '0-6 days' END AS posting_age,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'conversion') / count(*) FILTER (WHERE custom_track = 'click') END AS conversion_rate,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'qualified') / count(*) FILTER (WHERE custom_track = 'click') END AS qualified_rate
FROM a GROUP BY 1
