-- Publisher cost efficiency per day straight from the log.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
), per_day AS (
    SELECT publisher_id, CAST(ts AS DATE) AS dates,
           sum(bid) FILTER (WHERE custom_track = 'click') AS spend,
           count(*) FILTER (WHERE custom_track = 'click') AS c,
           count(*) FILTER (WHERE custom_track = 'conversion') AS a,
           count(*) FILTER (WHERE custom_track = 'qualified') AS q
    FROM events WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT d.publisher_id, p.publisher_name, d.dates, CAST(spend AS DOUBLE) AS total_spend,
       CASE WHEN c > 0 THEN spend / c ELSE 0.0 END AS cpc,
       CASE WHEN a > 0 THEN spend / a ELSE 0.0 END AS cpa,
       CASE WHEN q > 0 THEN spend / q ELSE 0.0 END AS cpql
FROM per_day d LEFT JOIN master_publisher p ON p.id = d.publisher_id
