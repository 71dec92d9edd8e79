-- Distinct action values among rows with a job, NULL as its own value.
SELECT DISTINCT custom_track FROM tracking WHERE job_id IS NOT NULL
