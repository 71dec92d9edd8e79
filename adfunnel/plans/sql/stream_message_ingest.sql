-- After the stream drains, the target holds the newest well-formed version of each key.
-- Newest well-formed version per key by (timestamp, partition, offset).
WITH m AS (
    SELECT topic, "partition", "offset", timestamp, decode(key) AS k, decode(value) AS v FROM fact_messages
), ok AS (SELECT * FROM m WHERE k IS NOT NULL AND json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE '0' END) = 'OBJECT'
), latest AS (
    SELECT k, arg_max(v, (timestamp, "partition", "offset")) AS v, max(timestamp) AS timestamp FROM ok GROUP BY k
)
SELECT k AS key, timestamp,
           json_extract_string(v, '$.id') AS id,
           json_extract_string(v, '$.created_date') AS created_date,
           json_extract_string(v, '$.last_modified_date') AS last_modified_date,
           json_extract_string(v, '$.is_active') AS is_active,
           json_extract_string(v, '$.dates') AS dates,
           json_extract_string(v, '$.hours') AS hours,
           json_extract_string(v, '$.company_id') AS company_id,
           json_extract_string(v, '$.group_id') AS group_id,
           json_extract_string(v, '$.campaign_id') AS campaign_id,
           json_extract_string(v, '$.publisher_id') AS publisher_id,
           json_extract_string(v, '$.job_id') AS job_id,
           json_extract_string(v, '$.bid_set') AS bid_set,
           json_extract_string(v, '$.clicks') AS clicks,
           json_extract_string(v, '$.spend_hour') AS spend_hour,
           json_extract_string(v, '$.feed_id') AS feed_id,
           json_extract_string(v, '$.sources') AS sources
FROM latest
