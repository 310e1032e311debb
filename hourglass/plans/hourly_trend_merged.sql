-- One trend point per event hour over every load that wrote it.
SELECT CAST(dates AS TIMESTAMP) + to_hours(hours) AS metric_time,
       CAST(sum(clicks) AS BIGINT) AS traffic_volume,
       CAST(sum(conversion) AS BIGINT) AS application_volume,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS loads
FROM tracking_hourly
GROUP BY ALL
