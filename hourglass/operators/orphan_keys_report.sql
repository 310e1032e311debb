-- Job and publisher ids of events missing from their dimensions.
WITH events AS (SELECT DISTINCT ON (create_time) * FROM tracking)
SELECT 'job' AS kind, job_id AS id, CAST(count(*) AS BIGINT) AS events,
       min(created_at AT TIME ZONE 'UTC') AS first_seen, max(created_at AT TIME ZONE 'UTC') AS last_seen
FROM events WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job) GROUP BY job_id
UNION ALL
SELECT 'publisher', publisher_id, CAST(count(*) AS BIGINT),
       min(created_at AT TIME ZONE 'UTC'), max(created_at AT TIME ZONE 'UTC')
FROM events WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT id FROM master_publisher) GROUP BY publisher_id
