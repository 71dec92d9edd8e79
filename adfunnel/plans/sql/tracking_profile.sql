-- Row count, NULL count and distinct non-NULL values of every column of the log.
SELECT 'create_time' AS column_name, count(*) AS row_count, count(*) - count(create_time) AS null_count, count(DISTINCT create_time) AS distinct_count FROM tracking
UNION ALL
SELECT 'bid' AS column_name, count(*) AS row_count, count(*) - count(bid) AS null_count, count(DISTINCT bid) AS distinct_count FROM tracking
UNION ALL
SELECT 'bn' AS column_name, count(*) AS row_count, count(*) - count(bn) AS null_count, count(DISTINCT bn) AS distinct_count FROM tracking
UNION ALL
SELECT 'campaign_id' AS column_name, count(*) AS row_count, count(*) - count(campaign_id) AS null_count, count(DISTINCT campaign_id) AS distinct_count FROM tracking
UNION ALL
SELECT 'cd' AS column_name, count(*) AS row_count, count(*) - count(cd) AS null_count, count(DISTINCT cd) AS distinct_count FROM tracking
UNION ALL
SELECT 'custom_track' AS column_name, count(*) AS row_count, count(*) - count(custom_track) AS null_count, count(DISTINCT custom_track) AS distinct_count FROM tracking
UNION ALL
SELECT 'de' AS column_name, count(*) AS row_count, count(*) - count(de) AS null_count, count(DISTINCT de) AS distinct_count FROM tracking
UNION ALL
SELECT 'dl' AS column_name, count(*) AS row_count, count(*) - count(dl) AS null_count, count(DISTINCT dl) AS distinct_count FROM tracking
UNION ALL
SELECT 'dt' AS column_name, count(*) AS row_count, count(*) - count(dt) AS null_count, count(DISTINCT dt) AS distinct_count FROM tracking
UNION ALL
SELECT 'ed' AS column_name, count(*) AS row_count, count(*) - count(ed) AS null_count, count(DISTINCT ed) AS distinct_count FROM tracking
UNION ALL
SELECT 'ev' AS column_name, count(*) AS row_count, count(*) - count(ev) AS null_count, count(DISTINCT ev) AS distinct_count FROM tracking
UNION ALL
SELECT 'group_id' AS column_name, count(*) AS row_count, count(*) - count(group_id) AS null_count, count(DISTINCT group_id) AS distinct_count FROM tracking
UNION ALL
SELECT 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM tracking
UNION ALL
SELECT 'job_id' AS column_name, count(*) AS row_count, count(*) - count(job_id) AS null_count, count(DISTINCT job_id) AS distinct_count FROM tracking
UNION ALL
SELECT 'md' AS column_name, count(*) AS row_count, count(*) - count(md) AS null_count, count(DISTINCT md) AS distinct_count FROM tracking
UNION ALL
SELECT 'publisher_id' AS column_name, count(*) AS row_count, count(*) - count(publisher_id) AS null_count, count(DISTINCT publisher_id) AS distinct_count FROM tracking
UNION ALL
SELECT 'rl' AS column_name, count(*) AS row_count, count(*) - count(rl) AS null_count, count(DISTINCT rl) AS distinct_count FROM tracking
UNION ALL
SELECT 'sr' AS column_name, count(*) AS row_count, count(*) - count(sr) AS null_count, count(DISTINCT sr) AS distinct_count FROM tracking
UNION ALL
SELECT 'ts' AS column_name, count(*) AS row_count, count(*) - count(ts) AS null_count, count(DISTINCT ts) AS distinct_count FROM tracking
UNION ALL
SELECT 'tz' AS column_name, count(*) AS row_count, count(*) - count(tz) AS null_count, count(DISTINCT tz) AS distinct_count FROM tracking
UNION ALL
SELECT 'ua' AS column_name, count(*) AS row_count, count(*) - count(ua) AS null_count, count(DISTINCT ua) AS distinct_count FROM tracking
UNION ALL
SELECT 'uid' AS column_name, count(*) AS row_count, count(*) - count(uid) AS null_count, count(DISTINCT uid) AS distinct_count FROM tracking
UNION ALL
SELECT 'utm_campaign' AS column_name, count(*) AS row_count, count(*) - count(utm_campaign) AS null_count, count(DISTINCT utm_campaign) AS distinct_count FROM tracking
UNION ALL
SELECT 'utm_content' AS column_name, count(*) AS row_count, count(*) - count(utm_content) AS null_count, count(DISTINCT utm_content) AS distinct_count FROM tracking
UNION ALL
SELECT 'utm_medium' AS column_name, count(*) AS row_count, count(*) - count(utm_medium) AS null_count, count(DISTINCT utm_medium) AS distinct_count FROM tracking
UNION ALL
SELECT 'utm_source' AS column_name, count(*) AS row_count, count(*) - count(utm_source) AS null_count, count(DISTINCT utm_source) AS distinct_count FROM tracking
UNION ALL
SELECT 'utm_term' AS column_name, count(*) AS row_count, count(*) - count(utm_term) AS null_count, count(DISTINCT utm_term) AS distinct_count FROM tracking
UNION ALL
SELECT 'v' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count FROM tracking
UNION ALL
SELECT 'vp' AS column_name, count(*) AS row_count, count(*) - count(vp) AS null_count, count(DISTINCT vp) AS distinct_count FROM tracking
