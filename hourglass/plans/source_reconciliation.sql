-- Batch versus stream clicks and conversions per event hour.
WITH per_hour AS (
    SELECT dates, hours,
           CAST(coalesce(sum(clicks) FILTER (WHERE sources = 'Cassandra'), 0) AS BIGINT) AS batch_clicks,
           CAST(coalesce(sum(clicks) FILTER (WHERE sources = 'Kafka'), 0) AS BIGINT) AS stream_clicks,
           CAST(coalesce(sum(conversion) FILTER (WHERE sources = 'Cassandra'), 0) AS BIGINT) AS batch_apps,
           CAST(coalesce(sum(conversion) FILTER (WHERE sources = 'Kafka'), 0) AS BIGINT) AS stream_apps
    FROM tracking_hourly
    WHERE dates IS NOT NULL
    GROUP BY ALL
)
SELECT *, batch_clicks - stream_clicks AS clicks_gap FROM per_hour
