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
SELECT coalesce(campaign_id, 0) AS campaign_id,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend,
       count(DISTINCT job_id) AS jobs,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'qualified') > 0 THEN
         coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
           / count(*) FILTER (WHERE custom_track = 'qualified') END AS cost_per_qualified
FROM ev GROUP BY 1
