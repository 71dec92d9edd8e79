-- Whole-period funnel per employer through each event's job (unknown jobs: NULL company).
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, rl, utm_campaign
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT j.company_id, count(DISTINCT ev.job_id) AS jobs,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'qualified') > 0 THEN
         coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
           / count(*) FILTER (WHERE custom_track = 'qualified') END AS cost_per_qualified,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'qualified') / count(*) FILTER (WHERE custom_track = 'click') END AS qualified_rate
FROM ev LEFT JOIN job j ON j.id = ev.job_id
GROUP BY 1
