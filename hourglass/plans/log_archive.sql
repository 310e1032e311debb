-- Days that leave the log for the archive, with their distinct events and surplus copies.
WITH log AS (
    SELECT create_time, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dates FROM tracking
)
SELECT dates, count(DISTINCT create_time) AS events, count(*) - count(DISTINCT create_time) AS copies
FROM log
WHERE dates < (SELECT max(dates) FROM log) - 13
GROUP BY dates
