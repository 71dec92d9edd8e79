-- The newest readable version of each key, summed per hour and key.
WITH m AS (
    SELECT "partition", "offset", timestamp, key, decode(value) AS v FROM fact_messages WHERE key IS NOT NULL
), latest AS (
    SELECT key, arg_max(v, (timestamp, "partition", "offset")) AS v, max(timestamp) AS timestamp
    FROM m WHERE json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE '0' END) = 'OBJECT' GROUP BY key
), f AS (
    SELECT timestamp, nullif(trim(v->>'$.job_id'), '') AS job_id, nullif(trim(v->>'$.dates'), '') AS dates,
           nullif(trim(v->>'$.hours'), '') AS hours, nullif(trim(v->>'$.publisher_id'), '') AS publisher_id,
           nullif(trim(v->>'$.campaign_id'), '') AS campaign_id, nullif(trim(v->>'$.group_id'), '') AS group_id,
           nullif(trim(v->>'$.clicks'), '') AS click, nullif(trim(v->>'$.conversion'), '') AS conversion,
           nullif(trim(v->>'$.qualified_application'), '') AS qualified,
           nullif(trim(v->>'$.disqualified_application'), '') AS unqualified, nullif(trim(v->>'$.spend_hour'), '') AS spend_hour
    FROM latest
), ok AS (
    SELECT * FROM f
    WHERE regexp_full_match(job_id, '\d+') AND TRY_CAST(dates AS DATE) IS NOT NULL AND regexp_full_match(dates, '\d{4}-\d\d-\d\d')
      AND regexp_full_match(hours, '\d+') AND TRY_CAST(hours AS INT) <= 23
      AND regexp_full_match(coalesce(publisher_id, '0') || coalesce(campaign_id, '0') || coalesce(group_id, '0')
                            || coalesce(click, '0') || coalesce(conversion, '0') || coalesce(qualified, '0') || coalesce(unqualified, '0'), '\d+')
      AND regexp_full_match(coalesce(spend_hour, '0'), '\d+(\.\d*)?')
), sums AS (
    SELECT job_id::BIGINT AS job_id, dates::DATE AS date, hours::INT AS hour, coalesce(publisher_id, '0')::BIGINT AS publisher_id,
           coalesce(campaign_id, '0')::BIGINT AS campaign_id, coalesce(group_id, '0')::BIGINT AS group_id,
           sum(unqualified::BIGINT)::BIGINT AS unqualified, sum(qualified::BIGINT)::BIGINT AS qualified,
           sum(conversion::BIGINT)::BIGINT AS conversion, sum(click::BIGINT)::BIGINT AS click, sum(spend_hour::DECIMAL(28,8)) AS spend
    FROM ok GROUP BY ALL
)
SELECT s.job_id, date, hour, publisher_id, j.company_id, s.campaign_id, s.group_id, unqualified, qualified, conversion, click,
       CASE WHEN click > 0 THEN floor(spend * 100 / click + 0.5) / 100 END AS bid_set, spend::DOUBLE AS spend_hour,
       (SELECT max(timestamp) FROM ok) AS Last_Updated_At, 'Cassandra' AS sources
FROM sums s LEFT JOIN job j ON j.id = s.job_id
