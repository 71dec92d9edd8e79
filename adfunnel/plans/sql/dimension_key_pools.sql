-- Id pools of the job dimension, one row per non-NULL value per job row.
SELECT 'job' AS pool, id FROM job
UNION ALL SELECT 'campaign', campaign_id FROM job WHERE campaign_id IS NOT NULL
UNION ALL SELECT 'company', company_id FROM job WHERE company_id IS NOT NULL
UNION ALL SELECT 'group', group_id FROM job WHERE group_id IS NOT NULL
