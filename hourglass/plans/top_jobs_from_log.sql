-- The 20 jobs with most clicks in the last seven days of the log.
WITH events AS (
    SELECT DISTINCT ON (create_time) * FROM tracking
    WHERE created_at AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-24 00:00:00' AND job_id IS NOT NULL
), per_job AS (
    SELECT job_id,
           CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
           CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS applications,
           CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified
    FROM events GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, job_id) AS INTEGER) AS rank, *
FROM per_job
ORDER BY clicks DESC, job_id
LIMIT 20
