-- Each publisher's clicks by UTC hour of day, with shares.
WITH clicks AS (
    SELECT DISTINCT ON (create_time) * FROM tracking
    WHERE custom_track = 'click' AND created_at IS NOT NULL
), per_hour AS (
    SELECT publisher_id, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
           CAST(count(*) AS BIGINT) AS clicks
    FROM clicks GROUP BY ALL
)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY publisher_id) AS share FROM per_hour
