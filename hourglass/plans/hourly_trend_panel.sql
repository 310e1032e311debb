-- Trend points of loads stamped in the dashboard range.
SELECT CAST(dates AS TIMESTAMP) + to_hours(hours) AS time,
       CAST(sum(clicks) AS BIGINT) AS traffic_volume,
       CAST(sum(conversion) AS BIGINT) AS application_volume
FROM tracking_hourly
WHERE updated_at AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-08 00:00:00'
GROUP BY CAST(dates AS TIMESTAMP) + to_hours(hours), updated_at
ORDER BY time NULLS FIRST
