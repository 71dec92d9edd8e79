-- Clicks within ten seconds of the start of a burst: ten clicks or more, five or more a user.
WITH clicks AS (
    SELECT DISTINCT create_time, coalesce(publisher_id, 0) AS publisher_id, coalesce(bid, 0) AS bid,
           coalesce('u' || uid, '-') AS user, CAST(epoch(strptime(ts, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS s,
           CAST(substr(ts, 1, 10) AS DATE) AS date, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
    FROM visit_log
    WHERE job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND custom_track = 'click'
), bursts AS (
    SELECT a.publisher_id, a.s
    FROM (SELECT DISTINCT publisher_id, s FROM clicks) a
    JOIN clicks c ON c.publisher_id = a.publisher_id AND c.s BETWEEN a.s AND a.s + 9
    GROUP BY 1, 2 HAVING count(*) >= 10 AND count(*) >= 5 * count(DISTINCT c.user)
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM bursts b WHERE b.publisher_id = c.publisher_id
                      AND c.s BETWEEN b.s AND b.s + 9) AS burst
    FROM clicks c
)
SELECT publisher_id, date, hour, count(*) AS clicks, count(*) FILTER (WHERE burst) AS burst_clicks,
       count(DISTINCT user) FILTER (WHERE burst) AS burst_users, sum(bid) FILTER (WHERE burst) AS burst_spend
FROM marked GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE burst) > 0
