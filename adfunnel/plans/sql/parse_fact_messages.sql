-- Keyed messages whose value is a JSON object, 16 fields read back as text.
WITH m AS (
    SELECT topic, "partition", "offset", timestamp, decode(key) AS k, decode(value) AS v FROM fact_messages
)
SELECT topic, "partition", "offset",
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.id') AS id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.created_date') AS created_date,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.last_modified_date') AS last_modified_date,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.is_active') AS is_active,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.dates') AS dates,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.hours') AS hours,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.company_id') AS company_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.group_id') AS group_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.campaign_id') AS campaign_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.publisher_id') AS publisher_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.job_id') AS job_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.bid_set') AS bid_set,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.clicks') AS clicks,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.spend_hour') AS spend_hour,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.feed_id') AS feed_id,
           json_extract_string(CASE WHEN json_valid(v) THEN v ELSE '{}' END, '$.sources') AS sources
FROM m WHERE k IS NOT NULL AND json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE '0' END) = 'OBJECT'
