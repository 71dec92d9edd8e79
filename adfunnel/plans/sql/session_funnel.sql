-- Per session id and job: first time of each stage, stages reached, click-to-qualified seconds.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, id,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS event_time
    FROM tracking
    WHERE job_id IS NOT NULL AND id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), s AS (
    SELECT id AS session_id, job_id, count(*) AS events,
           min(event_time) FILTER (WHERE custom_track = 'click') AS first_click,
           min(event_time) FILTER (WHERE custom_track = 'conversion') AS first_conversion,
           min(event_time) FILTER (WHERE custom_track = 'qualified') AS first_qualified,
           min(event_time) FILTER (WHERE custom_track = 'unqualified') AS first_unqualified
    FROM ev GROUP BY 1, 2
)
SELECT *, CAST((first_click IS NOT NULL)::INT + (first_conversion IS NOT NULL)::INT
               + (first_qualified IS NOT NULL)::INT + (first_unqualified IS NOT NULL)::INT AS INTEGER) AS stages_reached,
       CASE WHEN first_qualified >= first_click THEN CAST(epoch(first_qualified) - epoch(first_click) AS BIGINT) END
           AS click_to_qualified_seconds
FROM s
