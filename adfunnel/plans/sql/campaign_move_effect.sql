WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid, strptime(ts, '%Y-%m-%d %H:%M:%S') AS t FROM tracking
    WHERE job_id IS NOT NULL AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), last_changes AS (
    SELECT DISTINCT * FROM job_changes
    QUALIFY rank() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *, lag(op) OVER w AS op_before, lag(campaign_id) OVER w AS from_campaign
    FROM last_changes WINDOW w AS (PARTITION BY job_id ORDER BY changed_at)
), moves AS (
    SELECT job_id, changed_at::TIMESTAMP AS moved_at, from_campaign, campaign_id AS to_campaign FROM turns
    WHERE op <> 'delete' AND op_before <> 'delete' AND from_campaign IS DISTINCT FROM campaign_id
)
SELECT m.job_id, moved_at, from_campaign, to_campaign,
       count(*) FILTER (custom_track = 'click' AND t < moved_at) AS clicks_before,
       count(*) FILTER (custom_track = 'click' AND t >= moved_at) AS clicks_after,
       count(*) FILTER (custom_track = 'qualified' AND t < moved_at) AS qualified_before,
       count(*) FILTER (custom_track = 'qualified' AND t >= moved_at) AS qualified_after,
       coalesce(sum(bid) FILTER (custom_track = 'click' AND t < moved_at), 0)::DOUBLE AS spend_before,
       coalesce(sum(bid) FILTER (custom_track = 'click' AND t >= moved_at), 0)::DOUBLE AS spend_after
FROM moves m LEFT JOIN ev ON m.job_id = ev.job_id AND t >= moved_at - INTERVAL 7 DAY AND t < moved_at + INTERVAL 7 DAY
GROUP BY 1, 2, 3, 4
