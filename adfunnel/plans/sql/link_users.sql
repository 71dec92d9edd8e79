-- User ids reachable from each other through shared visits; the least one names the person.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT a.uid, b.uid AS other
    FROM visit_log a JOIN visit_log b ON a.id = b.id WHERE a.uid IS NOT NULL AND b.uid IS NOT NULL
), reached(uid, other) AS (
    SELECT DISTINCT uid, uid FROM visit_log WHERE uid IS NOT NULL
    UNION
    SELECT r.uid, p.other FROM reached r JOIN pairs p ON r.other = p.uid
)
SELECT uid, min(other) AS person_id, count(*) AS uids FROM reached GROUP BY 1
