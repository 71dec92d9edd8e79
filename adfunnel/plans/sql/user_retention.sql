WITH days AS (
    SELECT DISTINCT uid, strptime(ts, '%Y-%m-%d %H:%M:%S')::DATE AS day FROM visit_log
    WHERE uid IS NOT NULL AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), firsts AS (
    SELECT uid, min(day) AS cohort_date FROM days GROUP BY uid
), cohorts AS (
    SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date
)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day, count(*) AS users, cohort_users,
       count(*) / cohort_users AS retention
FROM days JOIN firsts USING (uid) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day - cohort_date, cohort_users
