-- Funnel events whose first covering load (least stamp >= ts) ran before they arrived.
WITH ev AS (
    SELECT DISTINCT create_time, custom_track,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS event_time,
           make_timestamp((CAST(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)) AS BIGINT)
                                   - 122192928000000000) // 10) AS arrival
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), loads AS (SELECT DISTINCT CAST(Last_Updated_At AT TIME ZONE 'UTC' AS TIMESTAMP) AS s FROM events_etl
), cov AS (
    SELECT ev.*, (SELECT min(s) FROM loads WHERE loads.s >= ev.event_time) AS cover FROM ev
)
SELECT date, hour, count(*) AS lost_events, count(*) FILTER (WHERE custom_track = 'click') AS lost_clicks,
       CAST(max(floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM cov WHERE cover IS NOT NULL AND arrival > cover
GROUP BY date, hour
