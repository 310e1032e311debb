-- Conversion funnel per job and day straight from the log.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
), per_day AS (
    SELECT job_id, CAST(ts AS DATE) AS dates,
           nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS total_clicks,
           nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS total_apps,
           nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS total_qualified
    FROM events WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT job_id, dates,
       CAST(total_clicks AS BIGINT) AS total_clicks,
       CAST(total_apps AS BIGINT) AS total_apps,
       CAST(total_qualified AS BIGINT) AS total_qualified,
       CASE WHEN total_clicks > 0 THEN 100.0 * total_apps / total_clicks ELSE 0.0 END AS conversion_rate,
       CASE WHEN total_apps > 0 THEN 100.0 * total_qualified / total_apps ELSE 0.0 END AS qualification_rate
FROM per_day
