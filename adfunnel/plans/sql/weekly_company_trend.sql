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
, weekly AS (
    SELECT j.company_id, CAST(date_trunc('week', ev.date) AS DATE) AS week_start,
           CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend
    FROM ev LEFT JOIN job j ON j.id = ev.job_id
    GROUP BY 1, 2
)
SELECT w.company_id, w.week_start, w.spend, p.spend AS prev_spend, w.spend - p.spend AS change
FROM weekly w LEFT JOIN weekly p
  ON w.company_id IS NOT DISTINCT FROM p.company_id AND p.week_start = w.week_start - INTERVAL 7 DAY
