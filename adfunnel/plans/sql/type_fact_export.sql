-- Export text trimmed and typed by shape; failing fields become NULL and are listed in table order.
WITH t AS (
    SELECT nullif(trim(id, ' '), '') AS id, nullif(trim(created_date, ' '), '') AS created_date,
           nullif(trim(last_modified_date, ' '), '') AS last_modified_date, nullif(trim(is_active, ' '), '') AS is_active,
           nullif(trim(dates, ' '), '') AS dates, nullif(trim(hours, ' '), '') AS hours,
           nullif(trim(disqualified_application, ' '), '') AS disqualified_application,
           nullif(trim(qualified_application, ' '), '') AS qualified_application,
           nullif(trim(company_id, ' '), '') AS company_id, nullif(trim(group_id, ' '), '') AS group_id,
           nullif(trim(campaign_id, ' '), '') AS campaign_id, nullif(trim(publisher_id, ' '), '') AS publisher_id,
           nullif(trim(job_id, ' '), '') AS job_id, nullif(trim(bid_set, ' '), '') AS bid_set,
           nullif(trim(clicks, ' '), '') AS clicks, nullif(trim(spend_hour, ' '), '') AS spend_hour,
           nullif(trim(feed_id, ' '), '') AS feed_id, nullif(trim(conversion, ' '), '') AS conversion,
           sources
    FROM fact_export
), c AS (
    SELECT *,
        CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id_t,
        CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(created_date AS TIMESTAMP) END AS created_date_t,
        CASE WHEN regexp_full_match(last_modified_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(last_modified_date AS TIMESTAMP) END AS last_modified_date_t,
        CASE WHEN regexp_full_match(is_active, '-?[0-9]+') THEN TRY_CAST(is_active AS INTEGER) END AS is_active_t,
        CASE WHEN regexp_full_match(dates, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(dates AS DATE) END AS dates_t,
        CASE WHEN regexp_full_match(hours, '-?[0-9]+') THEN TRY_CAST(hours AS INTEGER) END AS hours_t,
        CASE WHEN regexp_full_match(disqualified_application, '-?[0-9]+') THEN TRY_CAST(disqualified_application AS INTEGER) END AS disqualified_application_t,
        CASE WHEN regexp_full_match(qualified_application, '-?[0-9]+') THEN TRY_CAST(qualified_application AS INTEGER) END AS qualified_application_t,
        CASE WHEN regexp_full_match(company_id, '-?[0-9]+') THEN TRY_CAST(company_id AS BIGINT) END AS company_id_t,
        CASE WHEN regexp_full_match(group_id, '-?[0-9]+') THEN TRY_CAST(group_id AS BIGINT) END AS group_id_t,
        CASE WHEN regexp_full_match(campaign_id, '-?[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id_t,
        CASE WHEN regexp_full_match(publisher_id, '-?[0-9]+') THEN TRY_CAST(publisher_id AS BIGINT) END AS publisher_id_t,
        CASE WHEN regexp_full_match(job_id, '-?[0-9]+') THEN TRY_CAST(job_id AS BIGINT) END AS job_id_t,
        CASE WHEN regexp_full_match(bid_set, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(bid_set AS DECIMAL(18,4)) END AS bid_set_t,
        CASE WHEN regexp_full_match(clicks, '-?[0-9]+') THEN TRY_CAST(clicks AS INTEGER) END AS clicks_t,
        CASE WHEN regexp_full_match(spend_hour, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(spend_hour AS DECIMAL(18,4)) END AS spend_hour_t,
        CASE WHEN regexp_full_match(feed_id, '-?[0-9]+') THEN TRY_CAST(feed_id AS INTEGER) END AS feed_id_t,
        CASE WHEN regexp_full_match(conversion, '-?[0-9]+') THEN TRY_CAST(conversion AS INTEGER) END AS conversion_t
    FROM t
)
SELECT id_t AS id, created_date_t AS created_date, last_modified_date_t AS last_modified_date,
       is_active_t AS is_active, dates_t AS dates, hours_t AS hours,
       disqualified_application_t AS disqualified_application, qualified_application_t AS qualified_application,
       company_id_t AS company_id, group_id_t AS group_id, campaign_id_t AS campaign_id,
       publisher_id_t AS publisher_id, job_id_t AS job_id, bid_set_t AS bid_set, clicks_t AS clicks,
       spend_hour_t AS spend_hour, feed_id_t AS feed_id, conversion_t AS conversion, sources,
       list_filter([
         CASE WHEN id IS NOT NULL AND id_t IS NULL THEN 'id' END,
         CASE WHEN created_date IS NOT NULL AND created_date_t IS NULL THEN 'created_date' END,
         CASE WHEN last_modified_date IS NOT NULL AND last_modified_date_t IS NULL THEN 'last_modified_date' END,
         CASE WHEN is_active IS NOT NULL AND is_active_t IS NULL THEN 'is_active' END,
         CASE WHEN dates IS NOT NULL AND dates_t IS NULL THEN 'dates' END,
         CASE WHEN hours IS NOT NULL AND hours_t IS NULL THEN 'hours' END,
         CASE WHEN disqualified_application IS NOT NULL AND disqualified_application_t IS NULL THEN 'disqualified_application' END,
         CASE WHEN qualified_application IS NOT NULL AND qualified_application_t IS NULL THEN 'qualified_application' END,
         CASE WHEN company_id IS NOT NULL AND company_id_t IS NULL THEN 'company_id' END,
         CASE WHEN group_id IS NOT NULL AND group_id_t IS NULL THEN 'group_id' END,
         CASE WHEN campaign_id IS NOT NULL AND campaign_id_t IS NULL THEN 'campaign_id' END,
         CASE WHEN publisher_id IS NOT NULL AND publisher_id_t IS NULL THEN 'publisher_id' END,
         CASE WHEN job_id IS NOT NULL AND job_id_t IS NULL THEN 'job_id' END,
         CASE WHEN bid_set IS NOT NULL AND bid_set_t IS NULL THEN 'bid_set' END,
         CASE WHEN clicks IS NOT NULL AND clicks_t IS NULL THEN 'clicks' END,
         CASE WHEN spend_hour IS NOT NULL AND spend_hour_t IS NULL THEN 'spend_hour' END,
         CASE WHEN feed_id IS NOT NULL AND feed_id_t IS NULL THEN 'feed_id' END,
         CASE WHEN conversion IS NOT NULL AND conversion_t IS NULL THEN 'conversion' END
       ], lambda x: x IS NOT NULL) AS bad_fields
FROM c
