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
, base AS (
    SELECT j.company_id, coalesce(ev.campaign_id, 0) AS campaign_id, coalesce(ev.publisher_id, 0) AS publisher_id,
           ev.custom_track, ev.bid
    FROM ev LEFT JOIN job j ON j.id = ev.job_id
), agg AS (
    SELECT 0 AS level, company_id, campaign_id, publisher_id,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS spend
    FROM base GROUP BY company_id, campaign_id, publisher_id
    UNION ALL
    SELECT 1, company_id, campaign_id, NULL, count(*) FILTER (WHERE custom_track = 'click'),
           coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
    FROM base GROUP BY company_id, campaign_id
    UNION ALL
    SELECT 2, company_id, NULL, NULL, count(*) FILTER (WHERE custom_track = 'click'),
           coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
    FROM base GROUP BY company_id
    UNION ALL
    SELECT 3, NULL, NULL, NULL, count(*) FILTER (WHERE custom_track = 'click'),
           coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0)
    FROM base
)
SELECT CAST(level AS INTEGER) AS level, CAST(company_id AS BIGINT) AS company_id,
       CAST(campaign_id AS BIGINT) AS campaign_id, CAST(publisher_id AS BIGINT) AS publisher_id,
       clicks, CAST(spend AS DOUBLE) AS spend
FROM agg
