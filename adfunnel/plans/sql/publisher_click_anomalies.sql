-- Per publisher: clicks, clicking users, clicks per user, busiest user's share; flagged when either
-- ratio is more than 3 population standard deviations above publishers with at least 50 clicks.
WITH ev AS (
    SELECT DISTINCT create_time, coalesce(publisher_id, 0) AS publisher_id, uid
    FROM tracking
    WHERE job_id IS NOT NULL AND custom_track = 'click'
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), per_user AS (
    SELECT publisher_id, uid, count(*) AS n FROM ev GROUP BY ALL
), p AS (
    SELECT publisher_id, sum(n) AS clicks, count(uid) AS clicking_users,
           CASE WHEN count(uid) > 0 THEN sum(n) / count(uid) END AS clicks_per_user,
           coalesce(max(n) FILTER (WHERE uid IS NOT NULL), 0) / sum(n) AS top_user_share
    FROM per_user GROUP BY publisher_id
), s AS (
    SELECT avg(clicks_per_user) AS m1, stddev_pop(clicks_per_user) AS s1,
           avg(top_user_share) AS m2, stddev_pop(top_user_share) AS s2
    FROM p WHERE clicks >= 50
)
SELECT publisher_id, CAST(clicks AS BIGINT) AS clicks, clicking_users, clicks_per_user, top_user_share,
       clicks >= 50 AND (coalesce(clicks_per_user > m1 + 3 * s1, false)
                         OR coalesce(top_user_share > m2 + 3 * s2, false)) AS flagged
FROM p, s
