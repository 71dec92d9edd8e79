-- Every click with its job's latest change and its user's click on the job before it.
WITH clicks AS (
    SELECT DISTINCT create_time, job_id, uid, bid, strptime(ts, '%Y-%m-%d %H:%M:%S') AS moment FROM tracking
    WHERE custom_track = 'click' AND job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), states AS (
    SELECT job_id, changed_at::TIMESTAMP AS changed_at, op, company_id, status FROM (SELECT DISTINCT * FROM job_changes)
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
), judged AS (
    SELECT c.*, s.company_id,
           NOT coalesce(s.op <> 'delete' AND s.status = 'open', false) AS expired,
           CASE WHEN uid IS NOT NULL THEN lag(moment) OVER (PARTITION BY c.job_id, uid ORDER BY moment, create_time) END AS earlier
    FROM clicks c ASOF LEFT JOIN states s ON c.job_id = s.job_id AND c.moment >= s.changed_at
), kinds AS (
    SELECT *, NOT expired AND coalesce(moment - earlier < INTERVAL 24 HOUR, false) AS invalid FROM judged
)
SELECT company_id, moment::DATE AS date, count(*) AS clicks, count(*) FILTER (expired) AS expired_clicks,
       count(*) FILTER (invalid) AS invalid_clicks, count(*) FILTER (NOT expired AND NOT invalid) AS billable_clicks,
       CAST(coalesce(sum(bid) FILTER (NOT expired AND NOT invalid), 0) AS DOUBLE) AS billable_spend
FROM kinds GROUP BY 1, 2
