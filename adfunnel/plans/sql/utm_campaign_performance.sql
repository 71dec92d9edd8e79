-- Funnel events per campaign tag trimmed of spaces and lower-cased ('(none)' when missing).
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, rl, utm_campaign
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
, t AS (
    SELECT *, CASE WHEN lower(trim(utm_campaign, ' ')) IS NULL OR lower(trim(utm_campaign, ' ')) = '' THEN '(none)'
                   ELSE lower(trim(utm_campaign, ' ')) END AS tag
    FROM ev
)
SELECT tag AS utm_campaign,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend,
       count(DISTINCT job_id) AS jobs,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'qualified') > 0 THEN
         coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
           / count(*) FILTER (WHERE custom_track = 'qualified') END AS cost_per_qualified
FROM t GROUP BY 1
