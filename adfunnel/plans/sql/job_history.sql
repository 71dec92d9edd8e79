-- Versions of each job between the changes that alter it.
WITH at_time AS (
    SELECT job_id, changed_at, op <> 'delete' AS alive, company_id, group_id, campaign_id, status
    FROM (SELECT DISTINCT * FROM job_changes)
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
), marked AS (
    SELECT job_id, changed_at, CASE WHEN alive THEN {'c': company_id, 'g': group_id, 'm': campaign_id, 's': status} END AS state
    FROM at_time
), turns AS (
    SELECT * FROM marked
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_id ORDER BY changed_at)
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY job_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT job_id, changed_at AS valid_from, valid_to, state.c AS company_id, state.g AS group_id,
       state.m AS campaign_id, state.s AS status
FROM ended WHERE state IS NOT NULL
