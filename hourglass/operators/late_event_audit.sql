-- Events written after the sink's mark but stamped at or before it.
WITH mark AS (SELECT max(updated_at AT TIME ZONE 'UTC') AS m FROM tracking_hourly),
keyed AS (
    SELECT DISTINCT create_time, created_at AT TIME ZONE 'UTC' AS created_at,
           CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN make_timestamp((CAST(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)) AS BIGINT)
                                     - 122192928000000000) // 10)
           END AS key_time
    FROM tracking
)
SELECT create_time, created_at, key_time, (epoch_us(key_time) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM keyed
WHERE key_time > (SELECT m FROM mark) AND created_at IS NOT NULL AND created_at <= (SELECT m FROM mark)
