-- Spend and cost per click, application and qualified lead per publisher and day.
WITH per_day AS (
    SELECT publisher_id, dates, sum(spend_hour) AS spend, sum(clicks) AS c,
           sum(conversion) AS a, sum(qualified_application) AS q
    FROM tracking_hourly
    GROUP BY ALL
)
SELECT d.publisher_id, p.publisher_name, d.dates, CAST(d.spend AS DOUBLE) AS total_spend,
       CASE WHEN c > 0 THEN spend / c ELSE 0.0 END AS cpc,
       CASE WHEN a > 0 THEN spend / a ELSE 0.0 END AS cpa,
       CASE WHEN q > 0 THEN spend / q ELSE 0.0 END AS cpql
FROM per_day d
LEFT JOIN master_publisher p ON p.id = d.publisher_id
