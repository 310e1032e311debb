-- Daily headline figures straight from the log.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
)
SELECT CAST(ts AS DATE) AS dates,
       CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified,
       CAST(count(*) FILTER (WHERE custom_track = 'unqualified') AS BIGINT) AS disqualified,
       CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend,
       CAST(count(DISTINCT job_id) AS BIGINT) AS jobs,
       CAST(count(DISTINCT publisher_id) AS BIGINT) AS publishers
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
