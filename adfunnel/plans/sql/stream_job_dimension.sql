-- The newest change of each job that isn't deleted.
SELECT job_id AS id, company_id, group_id, campaign_id, status, changed_at AS last_changed
FROM (SELECT * FROM (SELECT DISTINCT * FROM job_changes)
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE op <> 'delete'
