-- Hours whose click spend departs sharply from the publisher's recent same-hour spend.
WITH clicks AS (
    SELECT DISTINCT ON (create_time) * FROM tracking
    WHERE custom_track = 'click' AND created_at IS NOT NULL AND publisher_id IS NOT NULL
), hourly AS (
    SELECT publisher_id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour_start,
           CAST(coalesce(sum(bid), 0) AS DOUBLE) AS spend
    FROM clicks GROUP BY ALL
), keyed AS (
    SELECT *, datediff('day', DATE '1970-01-01', CAST(hour_start AS DATE)) AS day_number, hour(hour_start) AS hour_of_day
    FROM hourly
), scored AS (
    SELECT publisher_id, hour_start, spend,
           avg(spend) OVER w AS baseline_mean, stddev_samp(spend) OVER w AS baseline_std,
           count(spend) OVER w AS baseline_hours
    FROM keyed
    WINDOW w AS (PARTITION BY publisher_id, hour_of_day ORDER BY day_number RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT publisher_id, hour_start, spend, baseline_mean, baseline_std, CAST(baseline_hours AS BIGINT) AS baseline_hours,
       (spend - baseline_mean) / baseline_std AS z_score
FROM scored
WHERE baseline_hours >= 3 AND baseline_std > 0 AND abs((spend - baseline_mean) / baseline_std) >= 3
