-- A lossless round trip returns the export's 16 read-back columns unchanged.
SELECT id, created_date, last_modified_date, is_active, dates, hours, company_id, group_id, campaign_id, publisher_id, job_id, bid_set, clicks, spend_hour, feed_id, sources FROM fact_export
