-- Days with rows of loads after 2025-06-07, and what the refreshed summaries hold for them.
WITH touched AS (
    SELECT dates, count(*) AS new_rows FROM tracking_hourly WHERE updated_at AT TIME ZONE 'UTC' > TIMESTAMP '2025-06-07' GROUP BY dates
), publishers AS (
    SELECT dates, count(*) AS n FROM (SELECT DISTINCT dates, publisher_id FROM tracking_hourly) GROUP BY dates
), jobs AS (
    SELECT dates, count(*) AS n FROM (SELECT DISTINCT dates, job_id FROM tracking_hourly) GROUP BY dates
), totals AS (
    SELECT dates, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(spend_hour), 0) AS spend FROM tracking_hourly GROUP BY dates
)
SELECT t.dates, new_rows, p.n AS publisher_rows, j.n AS job_rows, CAST(clicks AS BIGINT) AS total_clicks, CAST(spend AS DOUBLE) AS total_spend
FROM touched t
JOIN publishers p ON p.dates IS NOT DISTINCT FROM t.dates
JOIN jobs j ON j.dates IS NOT DISTINCT FROM t.dates
JOIN totals s ON s.dates IS NOT DISTINCT FROM t.dates
