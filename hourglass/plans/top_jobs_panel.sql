-- The 20 job-days of the trailing week with the most clicks.
WITH per_day AS (
    SELECT job_id, dates, sum(clicks) AS c, sum(conversion) AS a, sum(qualified_application) AS q
    FROM tracking_hourly WHERE dates >= DATE '2025-06-01'
    GROUP BY ALL
)
SELECT job_id, CAST(c AS BIGINT) AS total_clicks, CAST(a AS BIGINT) AS total_apps, CAST(q AS BIGINT) AS total_qualified,
       CASE WHEN c > 0 THEN 100.0 * a / c ELSE 0.0 END AS conversion_rate,
       CASE WHEN a > 0 THEN 100.0 * q / a ELSE 0.0 END AS qualification_rate
FROM per_day
ORDER BY c DESC NULLS LAST, job_id NULLS FIRST, dates
LIMIT 20
