-- Spend, clicks and applications per employer and day.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
)
SELECT j.company_id, CAST(e.ts AS DATE) AS dates,
       CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS conversion,
       CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified_application,
       CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend,
       CAST(count(DISTINCT e.job_id) AS BIGINT) AS jobs
FROM events e LEFT JOIN job j ON j.id = e.job_id
WHERE e.ts IS NOT NULL
GROUP BY ALL
