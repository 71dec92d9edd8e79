-- Funnel events per lower-cased referrer host; no usable referrer is '(direct)'.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, rl, utm_campaign
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
, r AS (
    SELECT *, lower(regexp_extract(coalesce(rl, ''), '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]+)', 1)) AS h FROM ev
)
SELECT CASE WHEN h = '' THEN '(direct)' ELSE h END AS referrer, count(*) AS events,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend
FROM r GROUP BY 1
