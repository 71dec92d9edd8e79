-- Funnel events per device class from the screen width (below 768 phone, below 1280 tablet).
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, sr
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), d AS (
    SELECT *, CASE WHEN regexp_full_match(sr, '[0-9]{1,5}x[0-9]{1,5}') THEN CAST(split_part(sr, 'x', 1) AS INTEGER) END AS w
    FROM ev
)
SELECT CASE WHEN w IS NULL THEN '(unknown)' WHEN w < 768 THEN 'phone' WHEN w < 1280 THEN 'tablet' ELSE 'desktop' END AS device,
       count(*) AS events,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'conversion') / count(*) FILTER (WHERE custom_track = 'click') END AS conversion_rate,
       CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0 THEN
         count(*) FILTER (WHERE custom_track = 'qualified') / count(*) FILTER (WHERE custom_track = 'click') END AS qualified_rate
FROM d GROUP BY 1
