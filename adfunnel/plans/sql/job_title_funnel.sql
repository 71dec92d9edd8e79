-- The title up to '|', plain; the city follows the last ' - '.
WITH ev AS (
    SELECT DISTINCT create_time, job_id, custom_track, bid
    FROM tracking
    WHERE job_id IS NOT NULL
      AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
), plain AS (
    SELECT id, trim(regexp_replace(replace(strip_accents(lower(nfc_normalize(split_part(title, '|', 1)))), 'đ', 'd'),
                                   ' +', ' ', 'g'), ' ') AS t
    FROM job
), parts AS (
    SELECT id, CASE WHEN contains(t, ' - ') THEN regexp_extract(t, '^(.*) - (.*)$', 2) END AS city,
           regexp_replace(CASE WHEN contains(t, ' - ') THEN regexp_extract(t, '^(.*) - (.*)$', 1) ELSE t END,
                          '^(senior|junior|lead|intern|mid-level)( |$)', '') AS role
    FROM plain
)
SELECT coalesce(nullif(CASE role WHEN 'ky su du lieu' THEN 'data engineer' ELSE role END, ''), '(none)') AS role,
       coalesce(nullif(city, ''), '(none)') AS city,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
       coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend,
       CASE WHEN qualified > 0 THEN spend / qualified END AS cost_per_qualified
FROM ev LEFT JOIN parts ON parts.id = ev.job_id GROUP BY 1, 2
