-- Clicks, applications, disqualifications and spend per campaign and day.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
), per_day AS (
    SELECT campaign_id, CAST(ts AS DATE) AS dates,
           CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
           CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS conversion,
           CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified_application,
           CAST(count(*) FILTER (WHERE custom_track = 'unqualified') AS BIGINT) AS disqualified_application,
           CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend
    FROM events WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN clicks <> 0 THEN spend / clicks END AS cpc FROM per_day
