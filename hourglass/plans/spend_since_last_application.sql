-- Clicks and spend of each job since its last application.
WITH events AS (
    SELECT DISTINCT * FROM tracking WHERE created_at IS NOT NULL AND job_id IS NOT NULL
), applied AS (
    SELECT job_id, max(created_at) AS last_application_at
    FROM events WHERE custom_track IN ('conversion', 'qualified', 'unqualified') GROUP BY job_id
)
SELECT e.job_id, any_value(j.company_id) AS company_id, a.last_application_at, min(e.created_at) AS since,
       count(*) AS clicks, CAST(coalesce(sum(e.bid), 0) AS BIGINT) AS spend
FROM events e
LEFT JOIN applied a ON a.job_id = e.job_id
LEFT JOIN job j ON j.id = e.job_id
WHERE e.custom_track = 'click' AND (a.last_application_at IS NULL OR e.created_at > a.last_application_at)
GROUP BY e.job_id, a.last_application_at
