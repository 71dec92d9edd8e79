-- Hourly keys of funnel events up to the checkpoint with no fact row.
WITH c AS (
    SELECT CAST(coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AT TIME ZONE 'UTC' AS TIMESTAMP) AS c
    FROM events_etl
), ev AS (
    SELECT DISTINCT create_time, job_id, custom_track,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND strptime(ts, '%Y-%m-%d %H:%M:%S') <= (SELECT c FROM c)
)
SELECT job_id, date, hour, publisher_id, campaign_id, group_id, count(*) AS log_events,
       count(*) FILTER (WHERE custom_track = 'click') AS log_clicks
FROM ev
WHERE NOT EXISTS (SELECT 1 FROM events_etl f WHERE f.job_id = ev.job_id AND f.date = ev.date AND f.hour = ev.hour
                  AND f.publisher_id = ev.publisher_id AND f.campaign_id = ev.campaign_id AND f.group_id = ev.group_id)
GROUP BY ALL
