-- Daily stage totals of the log up to the checkpoint beside those of the distinct fact rows.
WITH c AS (
    SELECT CAST(coalesce(max(Last_Updated_At), TIMESTAMPTZ '1998-01-01 23:59:59+00') AT TIME ZONE 'UTC' AS TIMESTAMP) AS c
    FROM events_etl
), ev AS (
    SELECT DISTINCT create_time, custom_track, bid, CAST(substr(ts, 1, 10) AS DATE) AS date
    FROM tracking
    WHERE job_id IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND strptime(ts, '%Y-%m-%d %H:%M:%S') <= (SELECT c FROM c)
), l AS (
    SELECT date, count(*) FILTER (WHERE custom_track = 'click') AS log_click,
           count(*) FILTER (WHERE custom_track = 'conversion') AS log_conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS log_qualified,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS log_unqualified,
           CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS log_spend
    FROM ev GROUP BY date
), f AS (
    SELECT date, sum(click) AS fact_click, sum(conversion) AS fact_conversion, sum(qualified) AS fact_qualified,
           sum(unqualified) AS fact_unqualified, sum(spend_hour) AS fact_spend
    FROM (SELECT DISTINCT * FROM events_etl) GROUP BY date
), j AS (
    SELECT coalesce(l.date, f.date) AS date,
           CAST(coalesce(log_click, 0) AS BIGINT) AS log_click, CAST(coalesce(fact_click, 0) AS BIGINT) AS fact_click,
           CAST(coalesce(log_conversion, 0) AS BIGINT) AS log_conversion, CAST(coalesce(fact_conversion, 0) AS BIGINT) AS fact_conversion,
           CAST(coalesce(log_qualified, 0) AS BIGINT) AS log_qualified, CAST(coalesce(fact_qualified, 0) AS BIGINT) AS fact_qualified,
           CAST(coalesce(log_unqualified, 0) AS BIGINT) AS log_unqualified, CAST(coalesce(fact_unqualified, 0) AS BIGINT) AS fact_unqualified,
           coalesce(log_spend, 0) AS log_spend, coalesce(fact_spend, 0) AS fact_spend
    FROM l FULL OUTER JOIN f ON l.date = f.date
)
SELECT *, log_click = fact_click AND log_conversion = fact_conversion AND log_qualified = fact_qualified
          AND log_unqualified = fact_unqualified AND log_spend = fact_spend AS balanced
FROM j
