-- Daily sums of the distinct facts under the names of their job, employer and publisher.
WITH results AS (
    SELECT date, job_id, publisher_id, sum(coalesce(click, 0))::BIGINT AS clicks, sum(coalesce(conversion, 0))::BIGINT AS conversions,
           sum(coalesce(qualified, 0))::BIGINT AS qualified, sum(coalesce(unqualified, 0))::BIGINT AS unqualified,
           sum(coalesce(spend_hour, 0)) AS spend
    FROM (SELECT DISTINCT * FROM events_etl) GROUP BY ALL
), publishers AS (
    SELECT id, min(nullif(trim(name, ' '), '')) AS name FROM master_publisher GROUP BY 1
)
SELECT date, job_id, publisher_id, nullif(trim(j.title, ' '), '') AS job_title, j.company_id, nullif(trim(c.name, ' '), '') AS company_name,
       p.name AS publisher_name, clicks, conversions, r.qualified, r.unqualified, spend
FROM results r LEFT JOIN job j ON j.id = job_id LEFT JOIN company c ON c.id = j.company_id LEFT JOIN publishers p ON p.id = publisher_id
