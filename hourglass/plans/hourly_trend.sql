-- Traffic and application volume per event hour and load stamp.
SELECT CAST(dates AS TIMESTAMP) + to_hours(hours) AS metric_time,
       updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(sum(clicks) AS BIGINT) AS traffic_volume,
       CAST(sum(conversion) AS BIGINT) AS application_volume
FROM tracking_hourly
GROUP BY ALL
