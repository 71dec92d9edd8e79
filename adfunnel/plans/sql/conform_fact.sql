-- Fact rows renamed and retyped to the documented vocabulary.
SELECT CAST(date AS TIMESTAMP) AS dates, hour AS hours, job_id, publisher_id, campaign_id, group_id,
       bid_set, spend_hour, click AS clicks, conversion, qualified, unqualified, company_id, sources,
       Last_Updated_At AS latest_update_time
FROM events_etl
