-- Two or more clicks of a publisher on a job, each at most 30 minutes after the one before.
WITH clicks AS (
    SELECT DISTINCT ON (create_time) job_id, publisher_id, created_at AT TIME ZONE 'UTC' AS ts, bid FROM tracking
    WHERE custom_track = 'click' AND created_at IS NOT NULL AND job_id IS NOT NULL AND publisher_id IS NOT NULL
), starts AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY job_id, publisher_id ORDER BY ts) <= INTERVAL 30 MINUTES AS near FROM clicks
), bursts AS (
    SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY job_id, publisher_id ORDER BY ts) AS burst FROM starts
)
SELECT job_id, publisher_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS clicks, CAST(coalesce(sum(bid), 0) AS BIGINT) AS spend
FROM bursts GROUP BY job_id, publisher_id, burst HAVING count(*) > 1
