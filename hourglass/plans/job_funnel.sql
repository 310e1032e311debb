-- Clicks, applications, qualified applications and rates per job and day.
WITH per_day AS (
    SELECT job_id, dates, sum(clicks) AS total_clicks, sum(conversion) AS total_apps,
           sum(qualified_application) AS total_qualified
    FROM tracking_hourly
    GROUP BY ALL
)
SELECT job_id, dates,
       CAST(total_clicks AS BIGINT) AS total_clicks,
       CAST(total_apps AS BIGINT) AS total_apps,
       CAST(total_qualified AS BIGINT) AS total_qualified,
       CASE WHEN total_clicks > 0 THEN 100.0 * total_apps / total_clicks ELSE 0.0 END AS conversion_rate,
       CASE WHEN total_apps > 0 THEN 100.0 * total_qualified / total_apps ELSE 0.0 END AS qualification_rate
FROM per_day
