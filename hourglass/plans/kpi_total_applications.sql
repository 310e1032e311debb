-- Conversions stored by loads stamped in the dashboard range.
SELECT CAST(coalesce(sum(conversion), 0) AS BIGINT) AS total_applications
FROM tracking_hourly
WHERE updated_at AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-08 00:00:00'
