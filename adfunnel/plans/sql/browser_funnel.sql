-- Funnel events per browser family (name without trailing version; '(unknown)' when missing).
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, bn
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), b AS (
    SELECT *, regexp_replace(trim(bn, ' '), '\s+[0-9][0-9.]*$', '') AS fam FROM ev
)
SELECT CASE WHEN fam IS NULL OR fam = '' THEN '(unknown)' ELSE fam END AS browser, count(*) AS events,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'conversion') / count(*) FILTER (WHERE custom_track = 'click') END AS conversion_rate,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'qualified') / count(*) FILTER (WHERE custom_track = 'click') END AS qualified_rate
FROM b GROUP BY 1
