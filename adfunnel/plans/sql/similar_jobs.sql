-- All pairs of jobs with a common clicking user, the ten most similar of each job.
WITH clicks AS (
    SELECT DISTINCT job_id, uid FROM visit_log
    WHERE custom_track = 'click' AND job_id IS NOT NULL AND uid IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), sizes AS (
    SELECT job_id, count(*) AS users FROM clicks GROUP BY 1
), pairs AS (
    SELECT a.job_id, b.job_id AS similar_job_id, count(*) AS common_users
    FROM clicks a JOIN clicks b ON a.uid = b.uid AND a.job_id <> b.job_id GROUP BY 1, 2
), ranked AS (
    SELECT p.*, p.common_users / (a.users + b.users - p.common_users) AS similarity
    FROM pairs p JOIN sizes a ON a.job_id = p.job_id JOIN sizes b ON b.job_id = p.similar_job_id
)
SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, similar_job_id) AS INT) AS rank,
       similar_job_id, common_users, similarity
FROM ranked
QUALIFY rank <= 10
